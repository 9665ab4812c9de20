"""Column expressions with explicit null handling. All of them are evaluated in the JVM."""
