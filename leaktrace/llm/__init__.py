"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this subpackage. Install its dependencies with the ``leaktrace[llm]`` extra.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors need its dependencies installed but not leaktrace itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
