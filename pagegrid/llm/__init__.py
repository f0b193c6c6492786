"""Operators for preparing language-model training text: dedup, filters,
scoring, chat formatting and tokenization, each over whole tables."""
