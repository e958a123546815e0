"""Preparation of text corpora for training: filters, deduplication, mixing, sharding.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
them to the tables of one folder.  Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Tasks receive the helpers of this package by value, so executors can run
# them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
