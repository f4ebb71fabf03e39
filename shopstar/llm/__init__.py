"""Operators for preparing language-model training text.

Cleaning, de-duplicating, scoring and tokenizing documents at corpus scale.
``corpus_pipeline.py`` at the repository top chains several of them.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so workers need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
