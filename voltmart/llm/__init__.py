"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors need numpy,
pyarrow, xxhash and tokenizers installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
