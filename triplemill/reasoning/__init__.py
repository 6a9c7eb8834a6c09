"""RDFS and OWL-Horst entailment rules, applied individually or iterated to a fixed point."""
