"""Text and embedding jobs for preparing training corpora.

Every operator takes DataFrames and returns DataFrames.  Code that runs inside
Python workers is pickled by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
