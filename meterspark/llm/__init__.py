"""Prepare text corpora for training language models: extract, filter, deduplicate, score and pack.

Documents have an integer ``doc_id`` and a ``text``; pages have a ``page_id``, ``url`` and ``html``.
Unless an operator documents otherwise, null text is treated as empty, rows with null or duplicate
ids are processed normally, extra columns are ignored or passed through, and empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
