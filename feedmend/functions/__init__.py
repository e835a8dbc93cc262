"""Column expressions: per-row rules that run inside the JVM."""
