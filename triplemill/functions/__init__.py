"""Column expressions for RDF terms and statistics."""
