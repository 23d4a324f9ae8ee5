"""Score, segment and price customers from their billing history, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
