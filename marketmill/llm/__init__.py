"""Operators that turn a text corpus into training data: filter, deduplicate, score, mix, shard and pack.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Most scan the input more than
once and require the same rows in the same order each time, so it should be materialized. Unless noted otherwise:

- Each row is a separate document, even if its ID is null or duplicated.
- Null text is treated as empty, and text is never truncated.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so executors need only the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
