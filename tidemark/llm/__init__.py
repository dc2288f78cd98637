"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing, encoding.

Each module holds one operator over DataFrames; `jobs` applies the operators to the corpus tables
of a folder. Nothing outside this package imports it.
"""
