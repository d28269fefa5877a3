"""Operators that prepare text for training language models: filtering, deduplication, redaction and mixing.

They take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

- Null text is treated as empty, and text is never truncated.
- Duplicate input rows produce duplicate output rows. Ids need not be unique and may be null.
- Empty input produces an empty result with the usual schema.
- Reporting operators read only their documented columns, and operators that filter or rewrite documents pass all
  other columns through, so extra columns cannot cause name collisions.

Text offsets are 0-based code point positions with exclusive ends. The NumPy code is pickled by value and shipped with
each task, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
