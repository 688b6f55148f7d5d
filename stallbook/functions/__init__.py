"""Expression helpers based on Spark's built-in functions. None of them triggers a Spark job."""
