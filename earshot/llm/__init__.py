"""Prepare a text corpus for training language models: filter, deduplicate, redact, mix, tokenize and shard.

A corpus is a table with ``doc_id`` and ``text`` columns. Operators that return the corpus preserve all
other columns, regardless of name, and overwrite only their documented output columns.
"""
