"""Operators that turn a text corpus into training data for language models.

Text operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they
return the same rows with result columns added; a result column replaces an input column of the same
name, and all other columns pass through. On empty input, every operator returns an empty DataFrame
with its usual schema. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
