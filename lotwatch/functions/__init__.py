"""Column expressions for text, time and occupancy. All of them run inside the JVM."""
