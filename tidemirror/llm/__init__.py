"""Operators that prepare text for training language models.

Nothing else in the library imports this subpackage.  Each module holds one
operator; ``jobs`` applies them to the tables of a folder.
"""
