"""Preparation of text corpora for training language models.

Each operator takes a DataFrame of documents (``doc_id``, ``text`` and further
columns) and returns a DataFrame; ``matchday.llm.jobs`` runs them over a folder
of tables. Nothing outside this package depends on it.
"""
