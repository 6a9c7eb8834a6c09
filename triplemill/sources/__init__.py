"""Readers for triple tables, RDF dumps and the release store."""
