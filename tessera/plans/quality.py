"""Data-quality jobs: raw load with audit, row-count reconciliation, profiling, freshness and mart tests.

The raw tables are profiled exactly as stored. Mart tests return violations, so an empty result
means the warehouse passes that test.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.utils import AnalysisException

from tessera.functions import timestamp_seconds
from tessera.operators import checks as C
from tessera.operators import profiling as P
from tessera import sources as S
from tessera.plans.marketplace.warehouse import MART_NAMES, Marketplace
from tessera.sources.published import new_version, publish, published_folder
from tessera.sources.tables import MARKETPLACE_TABLES, read_table, stored, table_path, write_new

PROFILED_TABLES = (*MARKETPLACE_TABLES, "service_requests")

# Candidate natural key of each raw table (stored column names).
CANDIDATE_KEYS = {
    "plan_rates": ("PlanId", "RatingAreaId", "Tobacco", "Age", "RateEffectiveDate"),
    "plan_attributes": ("PlanId",),
    "benefit_cost_sharing": ("PlanId", "BenefitName"),
    "service_area_counties": ("IssuerId", "ServiceAreaId", "County"),
    "plan_crosswalk": ("PlanID_2025", "FIPSCode", "ZipCode"),
    "quality_ratings": ("PlanId",),
    "service_requests": ("unique_key",),
}

FRESHNESS_TABLES = ("plan_rates", "plan_attributes", "benefit_cost_sharing", "service_area_counties")
WARN_AFTER_DAYS = 180
ERROR_AFTER_DAYS = 365


def _raw(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def _now() -> datetime:
    return datetime.now().replace(microsecond=0)


def _wall_clock(moment: datetime) -> Column:
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def load_audit(spark: SparkSession, root: str, loaded_at: datetime | None = None, tables=MARKETPLACE_TABLES) -> DataFrame:
    """One audit row per raw table present in the root (absent tables have no row)."""
    loaded_at = loaded_at or _now()
    frames = []
    for name in tables:
        path = table_path(root, name)
        try:
            df = spark.read.parquet(path)
        except AnalysisException:
            continue
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(path).alias("source_file"),
                "row_count",
                F.lit(len(df.columns)).alias("column_count"),
                _wall_clock(loaded_at).alias("loaded_at"),
            )
        )
    if not frames:
        schema = "table_name string, source_file string, row_count bigint, column_count int, loaded_at timestamp_ntz"
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_marketplace_raw(
    spark: SparkSession, root: str, out: str | None = None, loaded_at: datetime | None = None
) -> DataFrame:
    """Copy the six raw tables unchanged, publish them as ``marketplace_raw`` and return their load audit.

    Every table is checked first: a missing or empty table fails the job before anything is
    written. Row counts are read from the written copies, so the audit describes what was stored. ``load_audit`` and
    ``absent_tables``, the expected tables that it lacks, are published with the copies.
    """
    loaded_at = loaded_at or _now()
    sources = {}
    for name in MARKETPLACE_TABLES:
        path = table_path(root, name)
        try:
            sources[name] = spark.read.parquet(path)
        except AnalysisException as err:
            raise FileNotFoundError(f"raw table {name} is missing at {path}") from err
        if sources[name].isEmpty():
            raise ValueError(f"raw table {name} at {path} has no rows")
    folder = published_folder(spark, "marketplace_raw", out)
    version = new_version(folder)
    audit = None
    for name, df in sources.items():
        target = write_new(df, table_path(version, name))
        stored = spark.read.parquet(target)
        row = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(table_path(root, name)).alias("source_file"),
            "row_count",
            F.lit(len(stored.columns)).alias("column_count"),
            _wall_clock(loaded_at).alias("loaded_at"),
        )
        audit = row if audit is None else audit.unionByName(row)
    audit = spark.read.parquet(write_new(audit, table_path(version, "load_audit")))
    write_new(check_tables_loaded(spark, root, audit), table_path(version, "absent_tables"))
    publish(spark, folder, version)
    return audit


def check_tables_loaded(spark: SparkSession, root: str, audit: DataFrame | None = None) -> DataFrame:
    """Expected raw tables with no row in the load audit (empty when all six are loaded).

    ``audit`` may be the stored one of a load; without it, the tables under ``root`` are counted.
    """
    audit = audit if audit is not None else load_audit(spark, root)
    expected = spark.createDataFrame([(n,) for n in MARKETPLACE_TABLES], "table_name string")
    return C.missing_names(expected, audit)


def reconcile_row_counts(spark: SparkSession, root: str, expected: DataFrame | None = None) -> DataFrame:
    """Loaded against expected row counts; no expectation passes, an unloaded expected table is 'missing'."""
    loaded = load_audit(spark, root).select("table_name", F.col("row_count").alias("loaded_rows"))
    if expected is None:
        expected = spark.createDataFrame([], "table_name string, expected_rows bigint")
    exp = expected.select("table_name", F.col("expected_rows").cast("bigint"))
    joined = loaded.join(exp, "table_name", "full_outer")
    status = (
        F.when(F.col("loaded_rows").isNull(), "missing")
        .when(F.col("expected_rows").isNull() | (F.col("expected_rows") == F.col("loaded_rows")), "pass")
        .otherwise("fail")
    )
    return joined.select("table_name", "loaded_rows", "expected_rows", status.alias("status"))


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and column: NULL count and rate with row and column counts."""
    return P.profile_nulls(_raw(spark, root, PROFILED_TABLES))


def profile_duplicates(spark: SparkSession, root: str, keys: Mapping[str, tuple] = CANDIDATE_KEYS) -> DataFrame:
    """Per raw table: groups and surplus rows repeating its candidate natural key."""
    return P.profile_duplicates(_raw(spark, root, PROFILED_TABLES), keys)


def profile_key_coverage(spark: SparkSession, root: str, keys: Mapping[str, tuple] = CANDIDATE_KEYS) -> DataFrame:
    """Non-blank count and rate of each candidate key column."""
    return P.profile_key_coverage(_raw(spark, root, PROFILED_TABLES), keys)


def profile_samples(spark: SparkSession, root: str) -> DataFrame:
    """Five smallest distinct values of each of the first twelve columns of every raw table."""
    return P.profile_samples(_raw(spark, root, PROFILED_TABLES))


def check_freshness(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Latest parseable import time per table and its age; warn after 180 days, error after 365."""
    as_of = as_of or _now()
    frames = []
    for name in FRESHNESS_TABLES:
        df = read_table(spark, root, name)
        frames.append(
            df.agg(F.max(timestamp_seconds("ImportDate")).alias("latest_import")).select(
                F.lit(name).alias("table_name"), "latest_import"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    age = F.extract(F.lit("DAY"), _wall_clock(as_of) - F.col("latest_import")).cast("bigint")
    status = (
        F.when(F.col("age_days").isNull() | (F.col("age_days") > ERROR_AFTER_DAYS), "error")
        .when(F.col("age_days") > WARN_AFTER_DAYS, "warn")
        .otherwise("pass")
    )
    return out.withColumn("age_days", age).withColumn("status", status)


MART_KEYS = (
    ("dim_issuer", "issuer_key"),
    ("dim_plan", "plan_key"),
    ("dim_metal_level", "metal_level_key"),
    ("dim_benefit", "benefit_key"),
    ("dim_age_band", "age_band_key"),
    ("dim_geography", "geography_key"),
    ("dim_plan_history", "plan_history_key"),
    ("fact_premium", "premium_key"),
    ("fact_plan_availability", "plan_availability_key"),
    ("fact_benefit_cost_sharing", "benefit_cost_sharing_key"),
    ("fact_plan_quality_rating", "plan_quality_key"),
)

RELATIONSHIPS = (
    ("fact_premium", "plan_key", "dim_plan", "plan_key"),
    ("fact_premium", "age_band_key", "dim_age_band", "age_band_key"),
    ("fact_premium", "geography_key", "dim_geography", "geography_key"),
    ("fact_plan_availability", "plan_key", "dim_plan", "plan_key"),
    ("fact_benefit_cost_sharing", "plan_key", "dim_plan", "plan_key"),
    ("fact_benefit_cost_sharing", "benefit_key", "dim_benefit", "benefit_key"),
    ("dim_plan", "issuer_key", "dim_issuer", "issuer_key"),
)

ACCEPTED_METAL_LEVELS = ("Bronze", "Expanded Bronze", "Silver", "Gold", "Platinum", "Catastrophic", "Low", "High", "Unknown")


def check_unique_mart_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate key values that occur more than once in each mart."""
    m = Marketplace.read(spark, root)
    frames = [
        C.unique_violations(m.mart(t), c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "key_value", "occurrences"
        )
        for t, c in MART_KEYS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_fact_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values with no dimension row, per checked pair, with the child rows carrying them."""
    m = Marketplace.read(spark, root)
    frames = [
        C.relationship_violations(m.mart(child), col, m.mart(parent), field).select(
            F.lit(child).alias("child_table"),
            F.lit(col).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            "orphan_value",
            "child_rows",
        )
        for child, col, parent, field in RELATIONSHIPS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_marketplace_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store all marts, publish them in place of the former ones, and report rows and failed keys per mart, as stored.

    ``Marketplace.published`` opens the marts again, and every marketplace job takes the result in place of a data root.
    They lie under ``out``, or else under the shared folder. Failed keys are reported and stop nothing.
    """
    folder = published_folder(spark, "marketplace_marts", out)
    version = new_version(folder)
    m = Marketplace.from_marts(spark, Marketplace.read(spark, root).write_marts(version))
    publish(spark, folder, version)
    counts = [m.mart(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in MART_NAMES]
    report = counts[0]
    for count in counts[1:]:
        report = report.unionByName(count)
    repeated = check_unique_mart_keys(spark, m).groupBy("table_name").agg(F.count("*").alias("duplicate_keys"))
    orphans = check_fact_relationships(spark, m).groupBy(F.col("child_table").alias("table_name")).agg(F.count("*").alias("orphan_keys"))
    joined = report.join(repeated, "table_name", "left").join(orphans, "table_name", "left")
    return joined.fillna(0, ["duplicate_keys", "orphan_keys"])


def check_accepted_metal_levels(spark: SparkSession, root: str) -> DataFrame:
    """Plan metal levels outside the accepted list, with their row counts."""
    return C.accepted_values_violations(Marketplace.read(spark, root).dim_plan, "metal_level", ACCEPTED_METAL_LEVELS)


def check_non_negative_premiums(spark: SparkSession, root: str) -> DataFrame:
    """Premium rows with a negative monthly premium."""
    f = Marketplace.read(spark, root).fact_premium
    return C.negative_violations(f, "monthly_premium").select(
        "premium_key", "state_code", "plan_id", "rating_area_id", "age", "monthly_premium"
    )


def check_quality_join_flags(spark: SparkSession, root: str) -> DataFrame:
    """Quality rows flagged as joined whose plan key is NULL or absent from the plan dimension."""
    return _unresolved_quality_joins(Marketplace.read(spark, root))


def _unresolved_quality_joins(m: Marketplace) -> DataFrame:
    flagged = m.fact_plan_quality_rating.where(F.col("joins_to_dim_plan"))
    keys = m.dim_plan.select(F.col("plan_key").alias("__k")).distinct()
    missing = flagged.join(keys, flagged.plan_key == keys["__k"], "left_anti")
    return missing.select("plan_quality_key", "plan_id", "plan_key")


def check_not_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows whose surrogate key is NULL, counted per table and column."""
    m = Marketplace.read(spark, root)
    frames = [
        C.not_null_violations(m.mart(t), c).agg(F.count(F.lit(1)).alias("null_rows")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "null_rows"
        )
        for t, c in MART_KEYS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("null_rows") > 0)


# Tables whose files a run's manifest covers: the raw inputs of both warehouses and the evaluation inputs.
MANIFEST_TABLES = (*PROFILED_TABLES, "county_lookup", "eval_questions", "answer_runs", "metric_catalog", "review_ratings")


def file_manifest(spark: SparkSession, root: str, tables=MANIFEST_TABLES) -> DataFrame:
    """Relative path, size and SHA-256 of every data file of the input tables under ``root``."""
    return S.file_manifest(spark, root, tables)


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """One status row per declared mart test, with its violation count and how many tests pass.

    Every mart is built once and cut from its lineage in the cluster's checkpoint folder before the
    tests read it. Without that, each test would rebuild the marts it reads, because tests that prune
    different columns share no exchange. Row tests (not-null keys and the non-negative premium) are
    fused into one aggregate per mart. Unique keys and relationships are grouped and anti-joined
    checks, as in the single-test jobs. A test passes when it finds no violations: NULL keys for
    not-null, repeated key values for unique, orphan key values for relationships, rows for the
    other tests.
    """
    built = Marketplace.read(spark, root)
    m = Marketplace(spark, {}, {name: stored(built.mart(name)) for name in MART_NAMES})

    def status_row(df: DataFrame, name: str, kind: str, table: str, column: str | None) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("test_name"),
            F.lit(kind).alias("test_type"),
            F.lit(table).alias("table_name"),
            F.lit(column).cast("string").alias("column_name"),
            "violations",
        )

    frames = []
    for table, column in MART_KEYS:
        checks = [(f"not_null_{table}_{column}", "not_null", column, F.col(column).isNull())]
        if table == "fact_premium":
            checks.append(("non_negative_fact_premium_monthly_premium", "non_negative", "monthly_premium", F.col("monthly_premium") < 0))
        fused = m.mart(table).agg(*[F.count_if(flag).alias(name) for name, _, _, flag in checks])
        frames.extend(
            fused.select(
                F.lit(name).alias("test_name"),
                F.lit(kind).alias("test_type"),
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(name).alias("violations"),
            )
            for name, kind, column, _ in checks
        )
        frames.append(status_row(C.unique_violations(m.mart(table), column), f"unique_{table}_{column}", "unique", table, column))
    for child, column, parent, field in RELATIONSHIPS:
        orphans = C.relationship_violations(m.mart(child), column, m.mart(parent), field)
        frames.append(status_row(orphans, f"relationships_{child}_{column}", "relationships", child, column))
    metal = C.accepted_values_violations(m.dim_plan, "metal_level", ACCEPTED_METAL_LEVELS)
    frames.append(status_row(metal, "accepted_values_dim_plan_metal_level", "accepted_values", "dim_plan", "metal_level"))
    flags = _unresolved_quality_joins(m)
    frames.append(status_row(flags, "flagged_joins_fact_plan_quality_rating", "flagged_joins", "fact_plan_quality_rating", "plan_key"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    passed = F.col("violations") == 0
    # One row per declared test, so the window over all rows holds a few dozen rows.
    return out.select(
        "*",
        F.when(passed, "pass").otherwise("fail").alias("status"),
        F.count_if(passed).over(Window.partitionBy()).alias("tests_passing"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("tests_declared"),
    )
