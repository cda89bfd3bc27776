"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
