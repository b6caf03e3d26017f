"""Column expressions. Nothing here runs a Spark job."""
