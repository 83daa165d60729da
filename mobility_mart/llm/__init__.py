"""Prepare text for language model training: filter, deduplicate, mix, tokenize and shard.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns. They select
only the columns they need, so extra input columns never collide with output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
