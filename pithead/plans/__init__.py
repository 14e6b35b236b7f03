"""Production metrics and the batch jobs that load, correct and backfill them."""
