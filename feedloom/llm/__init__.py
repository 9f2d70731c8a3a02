"""Operators that prepare LLM training data from raw documents. The rest of the library does not depend on them.

Documents are a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* ids may be null or duplicated, and each row is treated as a separate document;
* extra columns never affect results, regardless of their names, and filters pass them through unchanged;
* empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
