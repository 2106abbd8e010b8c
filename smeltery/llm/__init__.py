"""Preparation of text corpora for training language models.

Every module holds one operation on a table of documents or web pages. The
operations need nothing but Spark, numpy and Arrow, and nothing else in the
library depends on them.
"""
