"""Operators for preparing language-model training text: sharding, filtering, deduplication,
decontamination, scoring and tokenised output."""
