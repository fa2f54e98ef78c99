"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and packing.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless noted otherwise:

- null text is treated as empty, and text is never truncated;
- every row is a document, even if its `doc_id` is null or duplicated; null ids sort last when breaking ties;
- extra columns are ignored regardless of name, and passed through by functions that return input rows;
- empty input produces an empty result.

Nothing else in the library depends on this package.
"""
