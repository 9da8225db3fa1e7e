"""Column expressions for timestamps, HTTP requests and JSON. All of them run inside the JVM."""
