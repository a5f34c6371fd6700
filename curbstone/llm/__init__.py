"""Operators that prepare text for training language models, built on Spark.

Each module holds one operator: near-duplicate removal, quality scoring,
sharding, repeated-line removal, source mixing, nearest-neighbour and exact
top-k search, HTML rendering, n-gram language-model scores, sequence
packing, language detection, alignment of two tokenizers and filter audits. ``queries`` applies each of them to a folder of tables.

Functions that run inside tasks are sent to the executors by value, so the
library need not be installed there; numpy, pyarrow and the packages a module
imports must be.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
