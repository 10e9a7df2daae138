"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless noted
otherwise, null text is treated as empty, texts are never truncated, and empty input gives an empty
result. Other input columns never affect a result, regardless of their names. Columns that an
operator adds to its input overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
