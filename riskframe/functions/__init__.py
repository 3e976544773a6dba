"""Column expressions for numbers, strings, timestamps, JSON and CSV. All of them run inside the JVM."""
