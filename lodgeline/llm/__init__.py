"""Operators for preparing text corpora at scale: filtering, de-duplication, mixing and output.

Each module holds one operator (``DataFrame -> DataFrame``) and says in its docstring how nulls, empty
tables, repeated rows and clashing column names are treated.  ``queries`` applies the operators to a
folder of tables.

Python functions of this package travel with the jobs that use them, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
