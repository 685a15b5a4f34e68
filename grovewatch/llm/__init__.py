"""Preparation of text corpora and embeddings for language-model training.

Each module holds one operator; ``jobs`` applies them to the tables of a data
folder. Operators take DataFrames and column names, never paths of their own.
"""
