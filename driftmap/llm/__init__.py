"""Operators for preparing language model training data from a document corpus.

``jobs`` applies each operator to the tables in a data directory. Nothing else in the library depends on
this package. Its code is pickled by value, so it does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
