"""The marketplace warehouse as one object of lazily built DataFrames.

``Marketplace.read(spark, root)`` binds the raw tables of a data root; every staged view, dimension
and fact is a property that builds its plan on first use. Nothing is computed until an action, so a
report that needs two marts only plans (and scans) what those marts read. ``write_marts`` saves the
marts once for repeated reporting, and ``Marketplace.from_marts`` reads them back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.marketplace import marts as M
from tessera.plans.marketplace import staging as S
from tessera.sources.published import latest_version, published_folder
from tessera.sources.tables import read_table, write_new

MART_NAMES = (
    "dim_issuer",
    "dim_plan",
    "dim_metal_level",
    "dim_benefit",
    "dim_age_band",
    "dim_geography",
    "dim_plan_history",
    "fact_premium",
    "fact_plan_availability",
    "fact_benefit_cost_sharing",
    "fact_plan_quality_rating",
)


class LazyTables(dict):
    """Raw tables of a data root, opened on first access."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self.spark = spark
        self.root = root

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        self[name] = df
        return df


class Marketplace:
    """Raw tables in, staged views and star-schema marts out (all lazy)."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], marts: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw = raw
        self._marts = marts or {}

    @classmethod
    def read(cls, spark: SparkSession, root: "str | Marketplace") -> "Marketplace":
        """Bind the raw tables of a data root; each is opened only when a mart needs it.

        A Marketplace is returned as it is, so every job that takes a root also answers from stored marts.
        """
        if isinstance(root, Marketplace):
            return root
        return cls(spark, LazyTables(spark, root))

    @classmethod
    def from_marts(cls, spark: SparkSession, path: str, root: str | None = None) -> "Marketplace":
        """Marts written earlier by ``write_marts``; staged views need the raw tables under ``root`` too."""
        return cls(spark, LazyTables(spark, root) if root else {}, {n: spark.read.parquet(f"{path.rstrip('/')}/{n}") for n in MART_NAMES})

    @classmethod
    def published(cls, spark: SparkSession, out: str | None = None, root: str | None = None) -> "Marketplace":
        """The marts that were built last, under ``out`` or else the session's shared folder."""
        return cls.from_marts(spark, latest_version(spark, published_folder(spark, "marketplace_marts", out)), root)

    def write_marts(self, path: str) -> str:
        """Write every mart under ``path``, where none may exist yet. Later marts are built from stored earlier ones."""
        base = path.rstrip("/")
        built = Marketplace(self.spark, self.raw, dict(self._marts))
        for name in MART_NAMES:
            df = built.mart(name)
            write_new(df, f"{base}/{name}")
            built._marts[name] = self.spark.read.schema(df.schema).parquet(f"{base}/{name}")
            built.__dict__.pop(name, None)
        return path

    def _mart(self, name: str, build) -> DataFrame:
        if name in self._marts:
            return self._marts[name]
        return build()

    # staging
    @cached_property
    def stage_rates(self) -> DataFrame:
        return S.stage_rates(self.raw["plan_rates"])

    @cached_property
    def stage_plans(self) -> DataFrame:
        return S.stage_plans(self.raw["plan_attributes"])

    @cached_property
    def stage_benefits(self) -> DataFrame:
        return S.stage_benefits(self.raw["benefit_cost_sharing"])

    @cached_property
    def stage_service_areas(self) -> DataFrame:
        return S.stage_service_areas(self.raw["service_area_counties"])

    @cached_property
    def stage_crosswalk(self) -> DataFrame:
        return S.stage_crosswalk(self.raw["plan_crosswalk"])

    @cached_property
    def stage_quality(self) -> DataFrame:
        return S.stage_quality(self.raw["quality_ratings"])

    @cached_property
    def band_rates(self) -> DataFrame:
        return S.band_rates(self.stage_rates)

    @cached_property
    def flag_benefits(self) -> DataFrame:
        return S.flag_benefits(self.stage_benefits)

    @cached_property
    def plan_base(self) -> DataFrame:
        return M.conform_plans(self.stage_plans)

    # dimensions
    @cached_property
    def dim_issuer(self) -> DataFrame:
        return self._mart("dim_issuer", lambda: M.dim_issuer(self.plan_base))

    @cached_property
    def dim_plan(self) -> DataFrame:
        return self._mart("dim_plan", lambda: M.dim_plan(self.plan_base))

    @cached_property
    def dim_metal_level(self) -> DataFrame:
        return self._mart("dim_metal_level", lambda: M.dim_metal_level(self.plan_base))

    @cached_property
    def dim_benefit(self) -> DataFrame:
        return self._mart("dim_benefit", lambda: M.dim_benefit(self.flag_benefits))

    @cached_property
    def dim_age_band(self) -> DataFrame:
        return self._mart("dim_age_band", lambda: M.dim_age_band(self.spark))

    @cached_property
    def dim_geography(self) -> DataFrame:
        return self._mart(
            "dim_geography",
            lambda: M.dim_geography(self.stage_service_areas, self.stage_rates, self.raw["county_lookup"]),
        )

    @cached_property
    def dim_plan_history(self) -> DataFrame:
        return self._mart("dim_plan_history", lambda: M.dim_plan_history(self.dim_plan, self.stage_crosswalk))

    # facts
    @cached_property
    def fact_premium(self) -> DataFrame:
        return self._mart("fact_premium", lambda: M.fact_premium(self.band_rates))

    @cached_property
    def fact_plan_availability(self) -> DataFrame:
        return self._mart(
            "fact_plan_availability", lambda: M.fact_plan_availability(self.dim_plan, self.stage_service_areas)
        )

    @cached_property
    def fact_benefit_cost_sharing(self) -> DataFrame:
        return self._mart("fact_benefit_cost_sharing", lambda: M.fact_benefit_cost_sharing(self.flag_benefits))

    @cached_property
    def fact_plan_quality_rating(self) -> DataFrame:
        return self._mart(
            "fact_plan_quality_rating", lambda: M.fact_plan_quality_rating(self.stage_quality, self.dim_plan)
        )

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)
