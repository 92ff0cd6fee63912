"""Text corpus preparation for language-model training: filter, deduplicate, tokenize and pack.

The operators take DataFrames with ``doc_id`` and ``text`` columns. Nothing else in halfstar depends
on this package.
"""
