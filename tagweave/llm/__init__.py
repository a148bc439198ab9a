"""Operators that prepare text corpora for language-model training.

Every operator takes a table with an integer ``doc_id`` and a string ``text``
(other columns are ignored or passed through) and runs as a Spark job.
"""
