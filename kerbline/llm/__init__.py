"""Text preparation for language-model training: extraction, filtering, deduplication, mixing and tokenisation.

Operators take a DataFrame of documents (``doc_id``, ``text``, ...) or pages (``page_id``, ``url``, ``html``).
Unless an operator documents otherwise, null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, text
is never truncated, duplicate rows are treated identically, empty input gives an empty result, other columns
pass through, and an input column with the same name as an output column is overwritten.

Nothing else in the library imports this package.
"""
