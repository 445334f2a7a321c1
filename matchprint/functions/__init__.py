"""Column functions. Winnowing and overlaps run in NumPy on Arrow batches, all others in the JVM."""
