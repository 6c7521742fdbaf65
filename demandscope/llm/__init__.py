"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or benchmark items, or
chat turns) and the thin job that applies it to the tables of a folder.
"""
