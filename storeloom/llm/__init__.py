"""Preparing text for language-model training.

Operators over a table of documents: personal data, quality scores, benchmark
contamination, chat formatting, repeated passages, near-duplicate lines and
documents, quality rules, toxicity, tokenization, languages, ranked search and
phrases. Each module holds one
operator with its own interface; ``queries`` applies them to the tables of a
folder with production parameters.
"""
