"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and shard.

Documents are rows with an integer `doc_id` and a `text` column. Operators add columns to their
input, overwriting existing columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
