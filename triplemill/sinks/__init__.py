"""Writers for RDF files, text and stored tables."""
