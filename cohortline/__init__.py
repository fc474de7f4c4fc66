"""Cohort analytics and risk modelling on Spark, for tables with one row per subject."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers used in tasks are serialized with the task, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
