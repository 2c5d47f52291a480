"""Operators that prepare text for training language models. Nothing else in the library depends on them.

``warc`` handles web archives; ``exact_dedup``, ``jaccard``, ``line_dedup`` and ``suffix_dedup`` detect duplicates;
``quality`` and ``licenses`` classify documents; ``pieces``, ``chat`` and ``packing`` build model inputs.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
