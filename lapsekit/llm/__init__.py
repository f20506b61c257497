"""Operators that prepare a text corpus for language-model training.

They take a table with the columns ``doc_id`` and ``text`` and ignore all others, regardless of name. The rest of the
library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy and Arrow kernels by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
