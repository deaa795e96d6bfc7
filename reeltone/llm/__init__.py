"""Training data preparation for language models: extraction, filtering, deduplication, tokenisation and packing.

Token ids are passed between operators as binary columns of little-endian unsigned 32-bit integers.
"""
