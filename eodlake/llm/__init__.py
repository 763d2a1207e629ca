"""Operators that turn raw text into training data for language models.

Operators read ``doc_id`` and ``text`` unless documented otherwise. All other columns, regardless of name, are ignored
by reporting operators and passed through unchanged by filtering operators. Texts are never truncated, and empty input
produces empty output. Each operator documents how it handles nulls, ties and duplicates.

Nothing else in the library depends on this package.
"""
