"""Load delivered workbooks into string-typed staging tables with row-level provenance."""
