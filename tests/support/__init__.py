"""Table builders and pure-Python reference implementations for testing the Spark jobs."""
