"""tessera: star-schema marts, data checks and answer evaluation as Spark DataFrame jobs.

Sub-packages:

* ``functions`` – reusable column expressions (text cleaning, money parsing, hashed keys, cell numbers).
* ``sources`` – reading raw tables, load audits, writing run outputs, file manifests.
* ``operators`` – generic DataFrame operators (profiling, data checks, exact quantiles, top-k).
* ``plans`` – the jobs: marketplace warehouse and reports, service-request warehouse and
  reports, answer evaluation.
* ``streaming`` – incremental ingestion of service-request extracts with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
