"""Operators that prepare text for training language models.

Extraction: ``warc`` and ``wrappers``. Quality scoring: ``quality_rules`` and ``site_quality``. Cleaning:
``near_duplicates``, ``repeats``, ``decontamination`` and ``pii``. Dataset assembly: ``mixing`` and
``tool_calls``. Similarity: ``fingerprints``, plus ``whitening`` and ``hard_negatives`` for embeddings.
``queries`` applies them to a directory of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
