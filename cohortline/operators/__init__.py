"""Generic DataFrame operators, independent of any study's columns or thresholds.

Value and condition arguments are Spark SQL expressions. The underscore prefix is reserved for
helper columns, so input column names should not use it.
"""
