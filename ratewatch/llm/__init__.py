"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames; `queries` applies them,
with production parameters, to the tables of a corpus folder.
"""
