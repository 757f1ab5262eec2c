"""Prepare text corpora for model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless of
name. ``queries`` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
