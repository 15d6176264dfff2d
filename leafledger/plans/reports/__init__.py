"""Collection reports: counts, richness, diversity and sizes."""
