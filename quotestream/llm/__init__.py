"""Operators for preparing text and embedding corpora: cleaning, linking, mixing, formatting."""
