"""Column expressions for text normalization, similarity, JSON and identifiers. All run natively in the JVM."""
