"""Text preprocessing operators for LLM training: cleaning, deduplication, tokenization and sharding.

The rest of the library does not depend on this package. See `README.md` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
