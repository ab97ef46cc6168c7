"""Preparing language-model training data: mixing, deduplication, licence and
toxicity scans, quality scores, chat formatting, vector search and tokenizing.

Nothing outside this subpackage imports it."""
