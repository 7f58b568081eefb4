"""Preparation of text and vectors for training language models.

Each module holds one operator: duplicate detection at several grains,
quality and language scores, licence detection, source mixing and
tokenisation.  ``jobs`` applies them to the tables of one folder.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
