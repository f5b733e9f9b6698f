"""Operators that turn a text corpus into training data for language models.

Documents are rows with a bigint `doc_id` and a string `text`. Unless documented otherwise, words
are delimited by ASCII whitespace, and null text is treated as an empty string.
"""
