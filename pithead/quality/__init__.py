"""Data quality audits for records that the metrics would drop, impute or double-count."""
