"""Preparation of training corpora: cleaning, deduplication, decontamination, tokenisation and packing."""
