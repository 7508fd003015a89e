"""Preparation of training corpora: filters, near-duplicates, mixing and packing.

Nothing else in the library imports this subpackage.
"""
