"""Operators that turn a text corpus into training data: filter, deduplicate, tokenise, pack, store and shard.

Documents are rows with an integer `doc_id` and a `text`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
