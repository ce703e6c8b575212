"""Operators that prepare language model training data from documents and web pages.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column.
All operators follow three conventions:

* A *report* returns one row per input row, including duplicates, with only the report's columns.
* A *filter* returns input rows with all columns unchanged, regardless of the column names.
* Null text is treated as an empty string, and empty input produces empty output.
"""
