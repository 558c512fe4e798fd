"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames. The functions that run in
Python tasks travel with the tasks, so executors need no installed copy of
this package, only numpy, pyarrow and the libraries a module names.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
