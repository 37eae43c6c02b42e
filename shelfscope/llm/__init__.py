"""Operators that prepare a text corpus for training language models.

``quality``          scores texts by how well they compress against good and bad examples
``jaccard``          finds near-duplicate documents by word n-gram similarity
``repeats``          deduplicates long passages, keeping the first occurrence
``decontamination``  detects benchmark questions, even with changed numbers, names and units
``licenses``         detects the licence families mentioned in documents
``secrets``          detects and redacts credentials
``pieces``           encodes and decodes with a SentencePiece model
``token_counts``     counts tokens using a byte-level BPE vocabulary
``sharding``         assigns rows to balanced shards that are stable under resizing
``neighbours``       searches embeddings using a k-nearest-neighbour graph
``jobs``             runs these operators on a directory of input tables

A *document* is a row with an integer ``doc_id`` and a ``text``. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
