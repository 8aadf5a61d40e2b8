"""Preparing text corpora for language-model training: duplicates, quality,
secrets, personal data, benchmark leaks, source mixing and web archives."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
