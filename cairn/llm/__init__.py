"""Operators for preparing text corpora: cleaning, de-duplication, tokens and archives."""
