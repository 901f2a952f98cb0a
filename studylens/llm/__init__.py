"""Operators that turn a corpus of documents into training data for language models.

Each module holds one operator.  An operator takes DataFrames and parameters and
returns a DataFrame; :mod:`studylens.llm.queries` applies the operators to the
tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so executors
# need the third-party packages but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
