"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns), and the job that applies it to the ``documents``
table of a folder: quality rules, byte-pair encoding, packed token files,
repeated-passage removal, sequence packing, fingerprints, near-duplicate
groups, and quality and toxicity classifiers.  ``fixity`` audits replicas of
web-archive records.

Conventions that hold for every operator: a null text counts as the empty text,
a null id is kept and sorts first, repeated rows are separate documents, an
empty table gives an empty result, and an input column that has the name of an
added column is replaced by it.
"""
