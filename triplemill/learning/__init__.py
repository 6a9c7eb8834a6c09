"""Machine learning on the graph: proximity, similarity, clustering, prediction and embeddings."""
