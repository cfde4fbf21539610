"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; ``corpus_queries`` applies each of them
to the tables of one folder. Nothing outside this package imports it.
"""
