"""Text preparation for language-model training: archives, filtering, deduplication, tokenization.

Operators take documents as a DataFrame with a `bigint` column `doc_id` and a string column `text`.
Rows that share an id are treated as duplicates of one document. Unless documented otherwise, null
text is treated as empty, text is never truncated, empty input produces an empty result, and extra
columns are ignored or passed through unchanged, regardless of their names.
"""
