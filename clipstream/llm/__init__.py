"""Operators that prepare web documents as language-model training data.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables with production parameters.
"""
