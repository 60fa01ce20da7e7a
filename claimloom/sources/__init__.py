"""Read deliveries and write tables and reports on any file system that Spark supports."""
