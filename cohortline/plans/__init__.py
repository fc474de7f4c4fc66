"""Batch jobs for the kidney study.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new subdirectory of the shared directory.

Each module has a ``*_sql`` counterpart with reference queries in DuckDB SQL. The queries share no
code or constants with the jobs, and the tests compare their results.
"""
