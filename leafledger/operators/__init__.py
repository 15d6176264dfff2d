"""Table operators. They take column names and rules as arguments and work on any schema."""
