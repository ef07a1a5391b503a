"""Operators that prepare text corpora for language-model training: deduplication, sharding,
licence scans, quality rules, tokenization, language-model scores and source mixing."""
