"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a DataFrame-in, DataFrame-out function; ``queries`` applies them to the
``documents``, ``pages`` and ``benchmark`` tables of one data folder.
"""
