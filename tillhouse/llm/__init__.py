"""Operators that prepare text for LLM training. The rest of the library does not depend on them.

Task code is pickled by value and sent with each job, so executors need only third-party packages.
"""

import sys

from pyspark import cloudpickle

from tillhouse import errors

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
