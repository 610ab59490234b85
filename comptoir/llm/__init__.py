"""Operators for preparing language-model training data: filters, near-duplicate
removal, decontamination, tokenisation and search over documents and vectors."""
