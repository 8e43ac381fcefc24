"""Preparing text corpora and embeddings for language-model training.

Each module holds one operator with a general interface over DataFrames; `queries` applies
them to the tables `documents`, `pages` and `embeddings` of a folder.
"""
