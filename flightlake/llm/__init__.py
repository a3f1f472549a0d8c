"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
them to the tables of a folder.  Unless an operator says otherwise, a null
text counts as an empty one, an empty table gives an empty result, repeated
rows are treated as separate rows, and further input columns are ignored.
"""
