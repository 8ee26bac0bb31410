"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text``, and unless it says otherwise:

* it returns one row for each input row, with the input's columns followed by its own; an input
  column named like one of its own is replaced;
* a text of any length is processed whole; a long one gets a portion of its own in its task;
* a null text counts as empty, and a null id as greater than all others;
* rows that share an id but not a text are different documents, and rows that share both are
  copies of each other;
* an empty table gives an empty result with the same columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
