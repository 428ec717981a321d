"""Batch and streaming jobs for data-lake tables, keyed items, event logs and Markdown sites."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers used in Python tasks are serialized with the task and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
