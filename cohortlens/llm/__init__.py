"""Operators that prepare text and embeddings as training data.

Each module holds one operator that takes DataFrames and column names.
:mod:`.queries` applies them to whole tables of a data folder.
"""
