"""Text preprocessing for language model training: filtering, deduplication, encoding and packing.

Operators take `documents`, a DataFrame with `doc_id` and `text`. Unless documented otherwise:

- Texts are never truncated. Null text is treated as empty, and empty input produces an empty
  result.
- IDs may be duplicated or null. Documents are ordered by ID, nulls first, and then by a hash of
  their text. Rows with the same ID and text get the same result.
- Operators that modify documents pass through all other columns, overwriting any that share a name
  with an output column. Other operators ignore extra columns.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
