"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``function(docs, ...) -> DataFrame`` over a
table with the columns ``doc_id`` and ``text``; :mod:`repolens.llm.jobs` runs
them over a folder of tables.
"""
