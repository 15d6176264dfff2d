"""Load clean rows into the normalized store, where each taxon has a single id."""
