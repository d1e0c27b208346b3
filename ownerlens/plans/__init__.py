"""Complete jobs: each takes a SparkSession and a tables folder."""
