"""Preparation of text and vectors for language-model training.

Each module holds one operator and the job that applies it to the tables of a
data folder. Nothing outside this package imports it.
"""
