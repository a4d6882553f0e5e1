"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and ignore other columns.
"""
