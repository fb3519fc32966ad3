"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
each operator returns every input row, including duplicates, with its output columns added. These
overwrite input columns of the same name; all other columns pass through unchanged. Empty input
produces an empty result with the same schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed. Task code must
# therefore not depend on any other part of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
