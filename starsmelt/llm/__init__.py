"""Prepare text for language-model training: extract, filter, deduplicate, decontaminate and tokenize it.

Every operator takes and returns a DataFrame. Unless documented otherwise:

- null text is treated as an empty string, and empty input produces empty output;
- each input row produces one output row, including duplicates and rows with null IDs;
- other columns pass through unchanged, but output columns overwrite input columns with the same name.
"""
