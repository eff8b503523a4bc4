"""DataFrame operators of the pipelines: cleaning, lookups, location, products, duplicates, gates, marts."""
