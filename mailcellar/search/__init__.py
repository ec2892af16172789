"""Full-text search: documents, the inverted index, queries and BM25 ranking."""
