"""Operators that turn an ingested corpus into training data: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Null text is treated as an empty string, and texts are always processed in full.
* An operator that adds columns to its input overwrites input columns with the same names.
  No other column can collide with its internal columns.
* Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only reruns its
  active tasks. They are deleted when the operator returns, unless its result depends on them.
* The only lasting config change is a smaller default size for the Arrow batches sent to Python.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
