"""Text preprocessing for language-model training: scoring, filtering, deduplication, search, formatting and packing.

The operators take DataFrames with ``doc_id`` and ``text`` columns. This package is pickled by value with each task,
so executors need NumPy, Arrow, zstandard and tokenizers installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
