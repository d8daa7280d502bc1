"""Text preprocessing for language model training. The rest of the library does not depend on it.

Task code is pickled by value, so executors need numpy, pyarrow, xxhash and tokenizers installed,
but not this package. Every operator returns an empty DataFrame for empty input.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
