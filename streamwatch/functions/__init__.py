"""Column expressions for timestamps, text and JSON. All of them run inside the JVM."""
