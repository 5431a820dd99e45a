"""Operators that prepare text corpora for training language models.

The input is a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and an empty input produces an empty result;
- a document is identified by the composite key ``(doc_id, text)``. Rows with the same key get the same result,
  rows that share only ``doc_id`` are different documents, and a null ``doc_id`` is valid and sorts first;
- other columns pass through unchanged, except that an output column overwrites an input column of the same name.
"""
