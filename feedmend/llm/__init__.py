"""Operators that turn a corpus of documents into training data for language models.

Operators read ``doc_id`` (an integer) and ``text``, and ignore all other columns regardless of name. Functions that
filter or rewrite a table pass those columns through. Null text is treated as empty, invalid UTF-8 bytes are treated
as U+FFFD, and empty input produces empty output. Texts are always read in full; a task holds a few megabytes of text
at a time, or a single text if that is larger. Each operator documents how it handles null and duplicate ids.

Nothing else in the library depends on this package.
"""
