"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases consistently:

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row, so empty input produces empty output.
* Other columns pass through, unless an output column of the same name overwrites them.
  Names that start with an underscore are reserved for temporary columns.
* Where order matters, documents are sorted by ``doc_id`` with nulls last, with a hash of the text
  as the tiebreaker. Rows with the same id and text count as one document and get the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
