"""General DataFrame operators: staging, skew-safe joins, paths, connected components and ranking."""
