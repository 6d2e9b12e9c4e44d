"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface; ``queries`` binds
the operators to the tables of a data folder.
"""
