"""Operators that prepare LLM training data from a corpus. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
