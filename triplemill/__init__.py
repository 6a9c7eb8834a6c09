"""Knowledge-graph analytics on PySpark: load RDF dumps, run inference and compute literature statistics."""

import sys

from pyspark import cloudpickle

from triplemill.graph import Alternative, Graph, OneOrMore, Sequence

__all__ = ["Alternative", "Graph", "OneOrMore", "Sequence"]

# Pickle the few executor-side helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
