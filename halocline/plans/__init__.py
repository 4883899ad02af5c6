"""Built-in jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Jobs that write data accept an `output` directory, defaulting to a new path in the shared directory.
"""
