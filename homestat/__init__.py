"""homestat: Spark-native cleaning, enrichment and market analytics for MLS listing exports.

The library is a set of ``DataFrame -> DataFrame`` operators (``homestat.operators``),
column expressions (``homestat.functions``), readers and writers (``homestat.sources``),
end-to-end jobs over a folder of tables (``homestat.plans``) and incremental ingest
(``homestat.streaming``).  Every job is a lazy Spark plan; fact rows never reach the
Python driver.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming", "session"]
