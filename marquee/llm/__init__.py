"""Operators that prepare text corpora for training language models.

Every module works on DataFrames of documents (``doc_id``, ``text`` and any
further columns). ``queries`` holds the jobs over a whole data folder.

Task code is pickled by value, so executors need only the third-party
libraries, not this package.
"""
