"""Operators and jobs for preparing text corpora for language-model training."""
