"""Tokenization: encoding and decoding, flat token files, indexed lookups and token counts.

Tokenizers are JSON files in the ``tokenizers`` library format. Executors need no local copy.
"""
