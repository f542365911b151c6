"""Operators for preparing language-model training text.

Each module holds one operator that takes and returns DataFrames:
near-duplicate grouping, secret scanning, document fingerprints, line
deduplication, language identification, repeated-passage removal, source
mixing, piece encoding, quality rules, a quality classifier, token counts,
conversation repair and an audit of document filters.
:mod:`infolens.llm.queries` applies each to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so a cluster
# needs numpy and pyarrow on its workers but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
