"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. It
selects the columns it needs by name, so additional columns can have any name. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
