"""Preparing text corpora for language-model training: filter, de-duplicate, redact, mix, pack, write."""
