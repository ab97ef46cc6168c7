"""A Spark library for quantitative research tables: point-in-time data,
features, validation splits, models, backtests and risk."""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (grouped pandas
# functions) are shipped with the task by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
