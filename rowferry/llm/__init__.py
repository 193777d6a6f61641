"""Prepares text corpora for training language models.

warc            resolves not-modified revisit records in a web crawl read by `warc_files`
url_filter      classifies URLs using a list and association rules mined from labels
language        detects each document's languages and their proportions
quality         filters out outlier documents using robust statistics
syncmers        fingerprints texts using position-preserving anchors
jaccard         links near-duplicates by the Jaccard similarity of their word n-grams
repeats         removes passages that already appear in an earlier document
context_mixing  scores texts in bits per byte; `unigram` is its word-level baseline
mixing          samples documents to match target proportions across multiple attributes
bpe             encodes texts to token ids and decodes them back
queries         predefined queries over a folder of Parquet tables

Operators read the `doc_id` and `text` columns unless documented otherwise, and always process the
full text. They preserve all input rows, including duplicates, and all input columns. A result
column replaces an input column of the same name; no other names are reserved. Empty input
produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
