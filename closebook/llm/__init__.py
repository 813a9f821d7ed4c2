"""Text preprocessing for language model training: filtering, deduplication, decontamination, formatting and packing.

Operators take a DataFrame of documents with a long `doc_id` and a string `text`. Null text is treated as
empty. Operators that add columns overwrite columns of the same name and preserve all others; operators that
return a new table ignore extra columns. Empty input produces an empty result. Each text is loaded in full,
so a task's memory usage is proportional to its longest text.

Nothing else in closebook depends on this package.
"""
