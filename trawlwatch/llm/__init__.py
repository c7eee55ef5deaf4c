"""Prepare crawled text for LLM training: archiving, filtering, mixing and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators treat null text
as an empty string, and none requires ids to be unique or non-null.
"""
