"""Operators that turn a text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame. :mod:`forecourt.llm.queries` applies them to
the tables in a directory. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
