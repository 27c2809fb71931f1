"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and a thin query that applies it to the
stored tables. Documents are rows with ``doc_id`` and ``text``; further columns are
ignored by the operators, so their names may be anything.
"""
