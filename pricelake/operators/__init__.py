"""DataFrame transformations: conforming, publishing, analytics, quality and enrichment."""
