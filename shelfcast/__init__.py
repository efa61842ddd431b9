"""Spark jobs that turn sales workbooks and podcast API responses into validated tables and reports."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so this package does not
# need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
