"""Operators for preparing text and vector corpora for model training."""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they call, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
