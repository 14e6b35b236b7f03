"""Mine production, fleet and weather analytics on Apache Spark."""
