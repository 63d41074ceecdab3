"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator.  Each takes and returns DataFrames, has a function of
``(spark, tables_dir)`` that applies it to a whole table, and keeps work inside
partitions wherever the method allows it.  Python work runs on Arrow batches.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Task functions travel with the job, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
