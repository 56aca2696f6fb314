"""End-to-end jobs over a folder of landed tables; each takes ``(spark, base_dir, ...)``."""

from homestat.plans import dynamics, features, ingest, market, quality, rates, refresh

__all__ = ["dynamics", "features", "ingest", "market", "quality", "rates", "refresh"]
