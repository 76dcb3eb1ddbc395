"""Layer builds and queries: silver, gold, analytics, reports, quality, landing and loads."""
