"""A retail lakehouse on PySpark: layered ELT, data marts, storage benchmarks and table maintenance.

Every job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
output also take ``lake_root``, a local path or object-store URL.
"""
