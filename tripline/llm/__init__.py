"""Text preprocessing for LLM training: filtering, deduplication, scoring, mixing and packing.

Operators take a DataFrame with `doc_id` and `text` columns. Throughout the package, words are split
on ASCII whitespace, null text is treated as empty, and text is never truncated.
"""
