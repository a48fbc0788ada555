"""Column expression helpers. Each takes and returns columns without triggering a Spark job."""
