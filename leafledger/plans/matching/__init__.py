"""Detect duplicate and conflicting records without merging them."""
