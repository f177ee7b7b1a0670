"""Preparing text corpora for language-model training: filtering, dedup, scoring, tokenizing."""
