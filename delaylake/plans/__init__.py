"""Runnable queries and jobs: each takes a SparkSession and the folder of landing tables."""
