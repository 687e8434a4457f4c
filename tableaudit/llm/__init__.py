"""Operators for preparing language-model training text.

Each module holds one operator with its own interface; ``jobs`` applies them
to the standard tables. Nothing outside this subpackage imports it.
"""
