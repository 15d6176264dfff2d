"""Reading workbooks and input tables, and publishing results."""
