"""DataFrame operators: cleaning, features, profiling, statistics, market measures,
rate enrichment and spatial assignment.  All compose with ``DataFrame.transform``."""

from homestat.operators import cleaning, enrichment, features, market, profiling, spatial, stats

__all__ = ["cleaning", "enrichment", "features", "market", "profiling", "spatial", "stats"]
