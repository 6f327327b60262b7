"""Session settings the jobs are designed for.

The jobs are plain DataFrame plans; these settings let Catalyst and adaptive execution do their part:
adaptive re-planning (runtime broadcast of small join sides, partition coalescing, skew-join splits),
UTC as the session zone so zoneless timestamps keep their wall-clock values, and ANSI mode so bad
casts fail loudly unless a ``try_`` form is used on purpose.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
