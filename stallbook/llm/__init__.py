"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full, without truncation.
- Duplicate rows are preserved and get identical results, and an empty input produces an empty output.
- Other columns pass through. An input column with the same name as an output column is overwritten.
"""
