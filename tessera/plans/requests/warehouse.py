"""Service-request (311) warehouse: one fact and three dimensions.

The fact keeps every extract row (repeats and later versions of a request included), parses the
two timestamps, upper-trims the borough and derives whole response hours and a closed flag. The
transformation is a single narrow projection.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import iso_timestamp, trim_spaces
from tessera.sources.tables import output_root, read_table, write_new

# 2020 census population of the five boroughs (upper-case borough names as in the fact).
BOROUGH_POPULATION_2020 = (
    ("BRONX", 1472654),
    ("BROOKLYN", 2736074),
    ("MANHATTAN", 1694251),
    ("QUEENS", 2405464),
    ("STATEN ISLAND", 495747),
)

RAW_PASS_THROUGH = (
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "status",
)


def response_hours(created, closed):
    """Hour boundaries crossed from created to closed, when closed is not before created."""
    hours = F.timestamp_diff("HOUR", F.date_trunc("hour", created), F.date_trunc("hour", closed))
    return F.when(created.isNotNull() & closed.isNotNull() & (closed >= created), hours.cast("bigint"))


def fact_service_request(raw: DataFrame) -> DataFrame:
    """One row per extract row with parsed times, response hours and a closed flag."""
    created = iso_timestamp("created_date")
    closed = iso_timestamp("closed_date")
    return raw.select(
        F.col("unique_key"),
        created.alias("created_at"),
        closed.alias("closed_at"),
        *RAW_PASS_THROUGH,
        F.upper(trim_spaces("borough")).alias("borough"),
        "incident_zip",
        "incident_address",
        "open_data_channel_type",
        response_hours(created, closed).alias("response_hours"),
        (F.col("status") == "Closed").alias("is_closed"),
    )


def dim_agency(raw: DataFrame) -> DataFrame:
    """Per agency code: the smallest agency name (a repeatable representative) and row count."""
    return raw.groupBy("agency").agg(
        F.min("agency_name").alias("agency_name"), F.count(F.lit(1)).alias("request_rows")
    )


def dim_complaint(raw: DataFrame) -> DataFrame:
    """Per complaint type: distinct descriptors and row count."""
    return raw.groupBy("complaint_type").agg(
        F.count_distinct("descriptor").alias("descriptor_count"), F.count(F.lit(1)).alias("request_rows")
    )


def dim_borough(spark: SparkSession) -> DataFrame:
    """The five boroughs with their 2020 population."""
    return spark.createDataFrame(list(BOROUGH_POPULATION_2020), "borough string, population_2020 int")


class ServiceRequests:
    """Lazy DataFrames of the service-request warehouse over one raw request table."""

    def __init__(self, spark: SparkSession, raw: DataFrame):
        self.spark = spark
        self.raw = raw

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "ServiceRequests":
        return cls(spark, read_table(spark, root, "service_requests"))

    @cached_property
    def fact(self) -> DataFrame:
        return fact_service_request(self.raw)

    @cached_property
    def timed(self) -> DataFrame:
        return self.fact.where(F.col("response_hours").isNotNull())

    @cached_property
    def dim_agency(self) -> DataFrame:
        return dim_agency(self.raw)

    @cached_property
    def dim_complaint(self) -> DataFrame:
        return dim_complaint(self.raw)

    @cached_property
    def dim_borough(self) -> DataFrame:
        return dim_borough(self.spark)


def build_service_request_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the fact, the three dimensions and a row-count table to a new run folder.

    Returns the written fact, read back from storage. Row counts come from the written tables.
    """
    sr = ServiceRequests.read(spark, root)
    run = output_root(spark, out, "service_request_warehouse")
    tables = {
        "fact_service_request": sr.fact,
        "dim_agency": sr.dim_agency,
        "dim_complaint": sr.dim_complaint,
        "dim_borough": sr.dim_borough,
    }
    counts = None
    for name, df in tables.items():
        write_new(df, f"{run}/{name}")
        c = spark.read.parquet(f"{run}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        c = c.select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    write_new(counts, f"{run}/row_counts")
    return spark.read.parquet(f"{run}/fact_service_request")

