"""RNA-sequencing analysis as Spark jobs: from raw reads to spliced alignments and expression."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few functions that run in Python workers by value,
# so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
