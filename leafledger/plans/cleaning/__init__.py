"""Convert staged text into typed, parsed and flagged rows. Cleaning never drops a row."""
