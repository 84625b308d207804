"""Build language model training data from web pages, documents and embeddings.

Nothing else in loomhouse imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need dependencies such as numpy and pyarrow, but not loomhouse itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
