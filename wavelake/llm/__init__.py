"""Jobs that prepare text corpora for training language models.

Each module holds one operator on DataFrames of texts or pages, and the thin query
that applies it to a folder of corpus tables. Nothing outside this package uses it.
"""
