"""Operators for preparing language-model training data: search, near duplicates,
classifiers, personal data, tokenisation, mixing, sharding and web captures."""
