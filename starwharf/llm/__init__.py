"""Operators that turn a raw corpus into training data for language models.

They take documents as a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
