"""Operators that prepare text corpora for language-model training.

Nothing else in the package imports this subpackage. Each module holds one
operator with its general interface; ``jobs`` applies them to whole tables.
"""
