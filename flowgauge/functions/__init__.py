"""Column expressions. All run inside the JVM; the library has no Python UDFs."""
