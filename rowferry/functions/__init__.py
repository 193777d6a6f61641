"""Column expressions. All of them are built-ins that run inside the JVM."""
