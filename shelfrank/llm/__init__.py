"""Operators that turn a raw corpus into training data for language models.

They share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD.
- Texts are processed whole. A task holds a few megabytes of text at a time, or a single text if it is larger.
- Input rows are not deduplicated, so a duplicate row counts as a separate document.
- Operators that add columns overwrite input columns of the same name and preserve all others.
"""
