"""Column expressions for cleaning manually entered values. All of them run in the JVM."""
