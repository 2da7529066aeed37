"""Operators for preparing language-model training data.

Each module holds one operator on a DataFrame; :mod:`tablewarden.llm.jobs` applies them to
the tables of a data folder.  The rest of the library does not depend on this package.
"""
