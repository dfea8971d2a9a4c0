"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Operators that report on documents read only the
columns they name. Operators that filter or rewrite documents pass all other columns through, regardless of name.
Nothing else in the library depends on this package.
"""
