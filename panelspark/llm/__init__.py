"""Operators for preparing text corpora: deduplication, archives, quality, licences, language models,
decontamination, mixing, token counts, secrets and similarity joins.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a folder.
"""
