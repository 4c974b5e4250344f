"""Per-key processors for Spark's keyed state. This is the only case logic that runs in Python.

Rows are dicts. Timestamps are microseconds since the epoch, and nested values are JSON strings.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
