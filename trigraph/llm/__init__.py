"""Operators that turn a raw web crawl into training data for language models.

Nothing else in the library imports this package. Its functions and models are pickled by value with
the tasks that use them, so executors need NumPy, PyArrow and xxhash but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
