"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and the query
that applies it to the ``documents`` or ``conversations`` table of a folder.
``corpus_pipeline.py`` at the top of the repository chains five of them.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the package's functions with them, so workers need no copy of it on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
