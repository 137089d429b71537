"""Prepare text corpora for LLM training: extraction, filtering, deduplication and tokenization.

All operators in this package follow these conventions:

- Column names are passed as arguments, and no other columns are read. An output column overwrites
  any existing column with the same name.
- Null text is treated as an empty string. Empty input gives an empty result with the usual schema.
- Documents are processed whole. A task holds a size-limited batch or a single oversized document.
- Intermediate tables are stored under ``spark.checkpoint.dir``, so losing an executor only requires
  rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
