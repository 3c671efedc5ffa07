"""Preparation of language-model training text on Spark.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables.  Operators read only the columns named in their
arguments, so other columns may carry any name.
"""

import sys

from pyspark import cloudpickle

# Operators run partly in Python workers; ship their code with the tasks so
# that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
