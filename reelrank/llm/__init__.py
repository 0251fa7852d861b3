"""Operators for preparing language-model training text.

Each module holds one operator on a table of texts; ``jobs`` applies them
to the tables of a folder.  Nothing else in the library imports this
subpackage.
"""
