"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator with its own docstring; ``jobs`` applies them
to whole tables. Nothing else in the library imports this package.
"""
