"""Spark SQL expression builders.

Row-level rules are defined as SQL strings. These need no SparkSession, can be written in a study
file, and let a hundred-column projection or aggregation be built in a few JVM calls instead of
thousands.
"""
