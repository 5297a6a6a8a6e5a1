"""A Spark sales warehouse that builds tables, facts, reports and models from XML files."""

import sys

from pyspark import cloudpickle

# Pickle by value so that helpers used in tasks are serialized with the task and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
