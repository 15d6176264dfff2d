"""The botanical data model: sheet layouts, vocabularies, and the tables and keys of the store."""
