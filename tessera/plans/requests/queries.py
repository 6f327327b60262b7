"""Service-request questions over the fact table.

"Timed" rows have a response time (closed at or after created). Every query is a group-by with
partial aggregation, so a borough or agency holding a large share of the rows is pre-combined in
every task before the shuffle. Medians are exact; their per-group state is one count per distinct
whole hour. Windows only ever run over already aggregated rows (months, agencies, boroughs), and
the population lookup is a fixed five-row table that is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.aggregates import asc, count_when, desc, median, rate, share, top_k
from tessera.plans.requests.warehouse import ServiceRequests



def _closed():
    return F.col("status") == "Closed"


def _rows():
    return F.count(F.lit(1))


def _hours():
    return F.col("response_hours")


def _fact(spark, root) -> DataFrame:
    return ServiceRequests.read(spark, root).fact


def _timed(spark, root) -> DataFrame:
    return ServiceRequests.read(spark, root).timed


def dim_agency(spark: SparkSession, root: str) -> DataFrame:
    """One row per agency code with a representative name and the number of request rows."""
    return ServiceRequests.read(spark, root).dim_agency


def dim_complaint(spark: SparkSession, root: str) -> DataFrame:
    """One row per complaint type with its distinct descriptor count and request rows."""
    return ServiceRequests.read(spark, root).dim_complaint


def _count_by(spark, root, key: str, k: int | None) -> DataFrame:
    agg = _fact(spark, root).groupBy(key).agg(_rows().alias("request_count"))
    order = (desc("request_count"), asc(key))
    return top_k(agg, k, *order) if k else agg.orderBy(*order)


def requests_by_agency(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Request rows per agency; the k largest."""
    return _count_by(spark, root, "agency", k)


def requests_by_borough(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Request rows per borough (Unspecified and NULL included); the k largest."""
    return _count_by(spark, root, "borough", k)


def requests_by_complaint(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Request rows per complaint type; the k largest."""
    return _count_by(spark, root, "complaint_type", k)


def requests_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Request rows per status."""
    return _count_by(spark, root, "status", None)


def requests_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Request rows per intake channel."""
    return _count_by(spark, root, "open_data_channel_type", None)


def _median_by(spark, root, keys: Sequence[str]) -> DataFrame:
    return _timed(spark, root).groupBy(*keys).agg(
        median(_hours()).alias("median_response_hours"), _rows().alias("closed_rows")
    )


def response_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Median response hours and timed rows per borough."""
    return _median_by(spark, root, ["borough"])


def response_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Median response hours and timed rows per intake channel."""
    return _median_by(spark, root, ["open_data_channel_type"])


def response_mean_median_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Median and mean response hours and timed rows per borough."""
    return _timed(spark, root).groupBy("borough").agg(
        median(_hours()).alias("median_response_hours"), F.avg(_hours()).alias("mean_response_hours"), _rows().alias("closed_rows")
    )


def _closed_rate_by(spark, root, key: str, min_rows: int, k: int | None) -> DataFrame:
    agg = (
        _fact(spark, root)
        .groupBy(key)
        .agg(share(_closed()).alias("closed_rate"), _rows().alias("request_count"))
        .where(F.col("request_count") >= min_rows)
    )
    order = (desc("closed_rate"), asc(key))
    return top_k(agg, k, *order) if k else agg.orderBy(*order)


def resolution_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows with status 'Closed' per borough (NULL status counts in the denominator)."""
    return _closed_rate_by(spark, root, "borough", 0, None)


def resolution_by_complaint(spark: SparkSession, root: str, min_rows: int = 1000, k: int = 20) -> DataFrame:
    """Closed share per complaint type with at least ``min_rows`` rows; the k highest."""
    return _closed_rate_by(spark, root, "complaint_type", min_rows, k)


def resolution_by_agency(spark: SparkSession, root: str, min_rows: int = 1000, k: int = 15) -> DataFrame:
    """Closed share per agency with at least ``min_rows`` rows; the k highest."""
    return _closed_rate_by(spark, root, "agency", min_rows, k)


def complaint_types_by_agency(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Distinct complaint types and rows per agency; the k with most types."""
    agg = _fact(spark, root).groupBy("agency").agg(
        F.count_distinct("complaint_type").alias("complaint_type_count"), _rows().alias("request_count")
    )
    return top_k(agg, k, desc("complaint_type_count"), desc("request_count"), asc("agency"))


def _slow_by(spark, root, keys: Sequence[str], min_rows: int, k: int) -> DataFrame:
    agg = _median_by(spark, root, keys).where(F.col("closed_rows") >= min_rows)
    return top_k(agg, k, desc("median_response_hours"), *[asc(c) for c in keys])


def response_by_agency(spark: SparkSession, root: str, min_rows: int = 1000, k: int = 15) -> DataFrame:
    """Median response hours per agency with enough timed rows; the k slowest."""
    return _slow_by(spark, root, ["agency"], min_rows, k)


def response_by_complaint(spark: SparkSession, root: str, min_rows: int = 1000, k: int = 20) -> DataFrame:
    """Median response hours per complaint type with enough timed rows; the k slowest."""
    return _slow_by(spark, root, ["complaint_type"], min_rows, k)


def response_by_agency_borough(spark: SparkSession, root: str, min_rows: int = 500, k: int = 20) -> DataFrame:
    """Median response hours per agency and borough with enough timed rows; the k slowest."""
    return _slow_by(spark, root, ["agency", "borough"], min_rows, k)


def slowest_agencies(spark: SparkSession, root: str, min_rows: int = 1000, k: int = 15) -> DataFrame:
    """Mean and median response hours per agency with enough timed rows; the k slowest by mean."""
    agg = (
        _timed(spark, root)
        .groupBy("agency")
        .agg(F.avg(_hours()).alias("mean_response_hours"), median(_hours()).alias("median_response_hours"), _rows().alias("closed_rows"))
        .where(F.col("closed_rows") >= min_rows)
    )
    return top_k(agg, k, desc("mean_response_hours"), asc("agency"))


def _populations(spark: SparkSession) -> DataFrame:
    return F.broadcast(ServiceRequests(spark, None).dim_borough)


def requests_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Requests per 1,000 residents for each borough with a known population."""
    per = _fact(spark, root).groupBy("borough").agg(_rows().alias("request_count"))
    return per.join(_populations(spark), "borough").select(
        "borough",
        "request_count",
        "population_2020",
        (F.col("request_count") * 1000.0 / F.col("population_2020")).alias("requests_per_1k"),
    )


def noise_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Noise complaints per 1,000 residents per borough."""
    noise = _fact(spark, root).where(F.col("complaint_type").startswith("Noise"))
    per = noise.groupBy("borough").agg(_rows().alias("noise_request_count"))
    return per.join(_populations(spark), "borough").select(
        "borough",
        "noise_request_count",
        "population_2020",
        (F.col("noise_request_count") * 1000.0 / F.col("population_2020")).alias("noise_requests_per_1k"),
    )


def borough_load_vs_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per borough with a population: requests per 1,000 residents, closed share and rows."""
    per = _fact(spark, root).groupBy("borough").agg(_rows().alias("request_count"), share(_closed()).alias("closed_rate"))
    return per.join(_populations(spark), "borough").select(
        "borough",
        (F.col("request_count") * 1000.0 / F.col("population_2020")).alias("requests_per_1k"),
        "closed_rate",
        "request_count",
    )


def agency_share(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Each agency's share of all rows, the total taken before the limit; the k largest."""
    per = _fact(spark, root).groupBy("agency").agg(_rows().alias("request_count"))
    total = F.sum("request_count").over(Window.partitionBy())
    agg = per.withColumn("share", rate(F.col("request_count"), total))
    return top_k(agg, k, desc("request_count"), asc("agency"))


def monthly_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request rows per creation month (month start; NULL creation times form one NULL month)."""
    month = F.date_trunc("month", F.col("created_at")).cast("timestamp_ntz")
    return _fact(spark, root).groupBy(month.alias("month")).agg(_rows().alias("request_count")).orderBy(asc("month"))


def monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """Rows per creation month and the change from the previous month present in the data."""
    per = monthly_requests(spark, root)
    prev = F.lag("request_count").over(Window.orderBy(F.col("month").asc_nulls_last()))
    return per.withColumn(
        "mom_change", F.when(F.col("month").isNotNull(), F.col("request_count") - prev).cast("bigint")
    )


def unresolved_by_complaint(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Rows with a status other than 'Closed' (NULL not counted) and all rows per complaint type."""
    agg = _fact(spark, root).groupBy("complaint_type").agg(
        count_when(F.col("status").isNotNull() & ~_closed()).alias("unresolved_count"), _rows().alias("request_count")
    )
    return top_k(agg, k, desc("unresolved_count"), asc("complaint_type"))


def unresolved_share_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Rows not closed (non-NULL status), all rows and their share per borough."""
    agg = _fact(spark, root).groupBy("borough").agg(
        count_when(F.col("status").isNotNull() & ~_closed()).alias("unresolved_count"), _rows().alias("request_rows")
    )
    return agg.withColumn("unresolved_share", rate("unresolved_count", "request_rows"))


def online_share_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Rows and the share submitted through the ONLINE channel per borough."""
    return _fact(spark, root).groupBy("borough").agg(
        _rows().alias("request_count"), share(F.col("open_data_channel_type") == "ONLINE").alias("online_share")
    )


def top_complaint_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent complaint type per borough; ties go to the smallest type."""
    per = _fact(spark, root).groupBy("borough", "complaint_type").agg(_rows().alias("request_count"))
    w = Window.partitionBy("borough").orderBy(desc("request_count"), asc("complaint_type"))
    return per.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


NOISE = "Noise"
HEAT = "Heat/Hot Water"


def noise_vs_heat_response(spark: SparkSession, root: str) -> DataFrame:
    """Median response hours of noise complaints against heat and hot-water complaints."""
    t = F.col("complaint_type")
    category = F.when(t.startswith("Noise"), NOISE).when(F.upper(t).contains("HEAT"), HEAT)
    rows = _timed(spark, root).withColumn("category", category).where(F.col("category").isNotNull())
    return rows.groupBy("category").agg(median(_hours()).alias("median_response_hours"), _rows().alias("closed_rows"))


def top_complaints_response(spark: SparkSession, root: str, n_types: int = 5) -> DataFrame:
    """Median response per borough over the most frequent complaint types of all rows."""
    top = requests_by_complaint(spark, root, n_types).select("complaint_type")
    rows = _timed(spark, root).join(F.broadcast(top), "complaint_type", "left_semi")
    return rows.groupBy("borough").agg(median(_hours()).alias("median_response_hours"), _rows().alias("closed_rows"))


def response_skew(spark: SparkSession, root: str, min_rows: int = 1000, k: int = 20) -> DataFrame:
    """Mean minus median response hours per complaint type with enough timed rows; the k largest gaps."""
    agg = (
        _timed(spark, root)
        .groupBy("complaint_type")
        .agg(F.avg(_hours()).alias("mean_response_hours"), median(_hours()).alias("median_response_hours"), _rows().alias("closed_rows"))
        .where(F.col("closed_rows") >= min_rows)
        .select(
            "complaint_type",
            "mean_response_hours",
            "median_response_hours",
            (F.col("mean_response_hours") - F.col("median_response_hours")).alias("skew_gap"),
            "closed_rows",
        )
    )
    return top_k(agg, k, desc("skew_gap"), asc("complaint_type"))


def repeat_addresses(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Addresses (with borough) with the most request rows; the k largest."""
    rows = _fact(spark, root).where(F.col("incident_address").isNotNull())
    agg = rows.groupBy("incident_address", "borough").agg(_rows().alias("request_count"))
    return top_k(agg, k, desc("request_count"), asc("incident_address"), asc("borough"))


def request_measures(spark: SparkSession, root: str, by: Sequence[str] = ("borough",), where=None) -> DataFrame:
    """Volume, median and mean response hours, resolution rate and online share by any column."""
    f = _fact(spark, root)
    if where is not None:
        f = f.where(where)
    return f.groupBy(*by).agg(
        _rows().alias("request_volume"),
        median(_hours()).alias("median_response_hours"),
        F.avg(_hours()).alias("mean_response_hours"),
        share(_closed()).alias("resolution_rate"),
        share(F.col("open_data_channel_type") == "ONLINE").alias("online_share"),
    )


def request_ratios(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Per borough and agency: rows, share of all filtered rows, and the borough's rows per 1,000 residents."""
    f = _fact(spark, root)
    if where is not None:
        f = f.where(where)
    per = f.groupBy("borough", "agency").agg(_rows().alias("request_count"))
    total = F.sum("request_count").over(Window.partitionBy())
    borough_rows = F.sum("request_count").over(Window.partitionBy("borough"))
    per = per.withColumn("agency_share", rate(F.col("request_count"), total)).withColumn("_borough_rows", borough_rows)
    joined = per.join(_populations(spark), "borough", "left")
    return joined.select(
        "borough",
        "agency",
        "request_count",
        "agency_share",
        (F.col("_borough_rows") * 1000.0 / F.col("population_2020")).alias("requests_per_1k_residents"),
    )


def open_request_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Requests opened, closed and still open at the end of the day, per agency and day on which any did either.

    Rows of one agency with the same key are versions of one request: it opens at its earliest creation and closes at
    its latest closing from then on. Requests marked as closed without such a time are left out, as their day is unknown.
    """
    rows = ServiceRequests.read(spark, root).fact.where(F.col("created_at").isNotNull())
    requests = rows.groupBy("agency", "unique_key").agg(
        F.min("created_at").alias("opened_at"),
        F.max("closed_at").alias("last_closed"),
        F.coalesce(F.max(F.col("status") == "Closed"), F.lit(False)).alias("marked"),
    )
    closed_at = F.when(F.col("last_closed") >= F.col("opened_at"), F.col("last_closed"))
    known = requests.withColumn("closed_at", closed_at).where(F.col("closed_at").isNotNull() | ~F.col("marked"))
    opened = F.struct(F.to_date("opened_at").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.struct(F.to_date("closed_at").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    days = (
        known.select("agency", F.inline(F.array(opened, closed)))
        .where(F.col("day").isNotNull())
        .groupBy("agency", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # one row per agency and day is left, so the running sum holds few rows however many requests there are
    so_far = Window.partitionBy("agency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(so_far))
