"""Analytical queries over compounds, chemical classes, publications and thesaurus descriptors."""
