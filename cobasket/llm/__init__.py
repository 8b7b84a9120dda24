"""Corpus preparation for language model training: filter, deduplicate, tokenize and shard.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. All
operators follow these rules:

- Null text is treated as empty, and empty input produces empty output.
- A *word* is a run of characters other than the space and U+0009 to U+000D.
- Texts are never truncated. Task memory scales with the longest text, not with the corpus.
- Where order matters, documents are sorted by ID, nulls last, and then by a hash of the text. Rows
  with the same ID and text count as one document, and each of them gets that document's result.
- Other columns may have any name. An operator that passes input columns through overwrites any
  whose names collide with its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
