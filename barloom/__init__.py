"""Daily stock-market loads, indicators, screens and trading-rule analytics on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors don't need barloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
