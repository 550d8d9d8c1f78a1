"""Preparation of text, conversations and embeddings as training data for language models.

Nothing else in the library depends on this package. Its task functions are pickled by value, so
executors need NumPy, PyArrow, xxhash and tiktoken installed, but not the library itself.
"""

from pyspark import cloudpickle

import coachtally

cloudpickle.register_pickle_by_value(coachtally)
