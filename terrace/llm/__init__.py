"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise, every row
is a document, even if its ID is null or duplicated, and null text is treated as empty. Other
columns pass through, unless overwritten by an output column of the same name. Empty input
produces an empty result.
"""
