"""Text corpus preprocessing for language model training.

Documents are DataFrames with an integer `doc_id` and a string `text`. Each module provides one
operator or building block, and `jobs` applies the operators to the tables in a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
