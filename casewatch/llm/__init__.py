"""Corpus preprocessing for language model training: extraction, deduplication, filtering, mixing.

Unless documented otherwise, each operator reads ``doc_id`` and ``text`` and follows these rules:

- Null text is treated as empty, and texts are never truncated. A task holds one Arrow batch at a
  time, so its memory usage scales with the longest text rather than with corpus size.
- Documents are ordered by ``doc_id``, nulls last, with a hash of the text as the tiebreaker.
  Rows with the same ID and text get the same result.
- Other columns may be null and have any name. They are passed through unchanged, unless an output
  column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
