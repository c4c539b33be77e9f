"""Models trained on sales data using Spark ML or DataFrame aggregations."""
