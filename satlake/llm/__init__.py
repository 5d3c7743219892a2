"""Operators for preparing text corpora: filtering, deduplication, decontamination and formatting."""
