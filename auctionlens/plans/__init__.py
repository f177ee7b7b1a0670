"""End-to-end jobs that take a SparkSession and a folder of stored tables."""
