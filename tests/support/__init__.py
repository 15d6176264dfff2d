"""Test helpers for building synthetic input and comparing results."""
