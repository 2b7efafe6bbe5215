"""Prepare text corpora for training language models: filter, deduplicate, mix and tokenize.

Operators take a DataFrame of *documents*, with an integer ``doc_id`` and a ``text`` column. See the
README in this directory for details. Nothing else in the library depends on this package.
"""
