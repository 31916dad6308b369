"""Operators for building language-model training data at scale.

Each module holds one operator with its own general interface, and a
``run_<name>(spark, data_dir)`` job that applies it to a whole table.  Nothing
else in the library imports this subpackage.

The functions that run inside tasks are shipped to the executors by value, so
the executors need PySpark, NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
