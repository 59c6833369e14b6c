"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. Operators that need Python
work on whole Arrow batches inside Spark tasks. The package's functions are pickled
by value, so executors need only Spark, numpy and pyarrow, not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
