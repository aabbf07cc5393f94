"""Preparation of text corpora for training language models: cleaning, de-duplication, mixing, encoding and packing."""
