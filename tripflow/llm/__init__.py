"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents and a job that applies
it to the ``documents`` table of a data folder.
"""
