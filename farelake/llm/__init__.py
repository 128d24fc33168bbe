"""Operators that turn a table of documents into training data for language models.

Every operator reads ``doc_id`` and ``text``, and handles edge cases consistently:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- A null ``doc_id`` is preserved and sorts last wherever rows are ordered by id.
- Rows with duplicate ids, including fully identical rows, are treated as separate rows.
- Other columns never affect the result, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
