"""Storage for job results and intermediate tables on any file system accessible to Spark."""
