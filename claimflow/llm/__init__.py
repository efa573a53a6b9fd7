"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames of whole documents and returns a DataFrame.
Only this subpackage knows them; the rest of the library does not import it.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the executors with the job, so that
# the library only has to be installed where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
