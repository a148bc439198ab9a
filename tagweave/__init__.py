"""tagweave: Spark jobs for a tagged artist catalogue.

The library turns an append-only snapshot log of artists and their tags,
landed web-API responses and stored bio embeddings into derived tables
(clean artists, tag pairs, similarity), and guards them with data-quality
gates. Every operator is a DataFrame -> DataFrame function; jobs in
``tagweave.plans`` and ``tagweave.streaming`` read tables from a folder and
write their results.
"""

__all__ = ["session", "schemas"]
