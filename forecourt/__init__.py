"""Used-car listing analytics on Spark: from landed pages to price marts."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
