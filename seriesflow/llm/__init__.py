"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in, DataFrame
out, column names as arguments); ``queries`` applies them to the named tables
under a base folder.  Nothing else in the library imports this package.
"""
