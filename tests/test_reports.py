"""Report tables against brute-force pandas versions computed from the same marts."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tessera.plans.marketplace import reports
from tessera.plans.marketplace.warehouse import Marketplace

from tables_folder import data_root

COUNTY = "service_area_county"


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="module")
def marts(spark, root):
    m = Marketplace.read(spark, root)
    names = ("dim_plan", "dim_issuer", "dim_geography", "fact_premium", "fact_plan_availability",
             "fact_plan_quality_rating", "fact_benefit_cost_sharing")
    return {n: getattr(m, n).toPandas() for n in names}


def rows(df):
    return [tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in r)
            for r in df.itertuples(index=False)]


def collected(spark_df):
    return [tuple(r) for r in spark_df.collect()]


def close(a, b):
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                else:
                    assert math.isclose(u, v, rel_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def county_availability(marts):
    g = marts["dim_geography"]
    g = g[g.geography_type == COUNTY]
    return marts["fact_plan_availability"].merge(
        g.drop(columns=["state_code", "service_area_id", "county_name", "business_year", "partial_county",
                        "covers_entire_state", "zip_codes", "service_area_name"]),
        on="geography_key",
    ).merge(g[["geography_key", "state_code", "service_area_id", "county_name"]].rename(
        columns={"state_code": "g_state", "service_area_id": "g_area", "county_name": "g_county"}), on="geography_key")


def markets(marts):
    a = county_availability(marts)
    a["geography_label"] = a.county_display_name.combine_first(a.g_county).combine_first(a.g_area).combine_first(
        a.rating_area_id)
    out = a.groupby(["g_state", "geography_label", "g_area"], dropna=False).agg(
        plan_count=("plan_key", "nunique"), issuer_count=("issuer_key", "nunique")).reset_index()
    return out.rename(columns={"g_state": "state_code", "g_area": "service_area_id"})[
        ["state_code", "geography_label", "service_area_id", "plan_count", "issuer_count"]]


def test_top_geographies_and_low_competition(spark, root, marts):
    m = markets(marts)
    top = m.sort_values(["plan_count", "issuer_count", "state_code", "geography_label", "service_area_id"],
                        ascending=[False, False, True, True, True], na_position="last").head(10)
    assert collected(reports.top_geographies(spark, root)) == rows(top)
    one = m[m.issuer_count == 1].sort_values(["plan_count", "state_code", "geography_label", "service_area_id"],
                                             ascending=[False, True, True, True], na_position="last").head(10)
    assert collected(reports.low_competition_markets(spark, root)) == rows(one)
    per_geo = county_availability(marts).groupby("geography_key").issuer_key.nunique()
    assert collected(reports.low_competition_count(spark, root)) == [(int((per_geo == 1).sum()),)]


def test_county_plan_issuer_counts(spark, root, marts):
    a = county_availability(marts)
    exp = a.groupby(["g_state", "county_display_name", "g_county", "county_fips"], dropna=False).agg(
        plan_count=("plan_key", "nunique"), issuer_count=("issuer_key", "nunique")).reset_index()
    got = sorted(collected(reports.county_plan_issuer_counts(spark, root)), key=repr)
    assert got == sorted(rows(exp), key=repr)


def test_county_opportunity_is_median_of_silver_plan_medians(spark, root, marts):
    a = county_availability(marts)
    a["county"] = a.county_display_name.combine_first(a.g_county)
    counts = a.groupby(["state_code", "county"], dropna=False).agg(
        plan_count=("plan_key", "nunique"), issuer_count=("issuer_key", "nunique")).reset_index()
    plan_medians = marts["fact_premium"].groupby("plan_key").monthly_premium.median()
    silver = set(marts["dim_plan"].loc[marts["dim_plan"].metal_level == "Silver", "plan_key"])
    pairs = a[["state_code", "county", "plan_key"]].drop_duplicates()
    pairs = pairs[pairs.plan_key.isin(silver) & pairs.plan_key.isin(plan_medians.index)].copy()
    pairs["pm"] = pairs.plan_key.map(plan_medians)
    med = pairs.groupby(["state_code", "county"], dropna=False).pm.median().rename("median_silver_plan_premium")
    exp = counts.merge(med.reset_index(), on=["state_code", "county"], how="left")
    got = sorted(collected(reports.county_opportunity(spark, root)), key=repr)
    close(got, sorted(rows(exp), key=repr))


def test_quality_reports(spark, root, marts):
    q = marts["fact_plan_quality_rating"]
    cov = q.groupby("joins_to_dim_plan").size()
    assert sorted(collected(reports.quality_join_coverage(spark, root))) == sorted(
        (bool(k), int(v)) for k, v in cov.items())
    orphans = q[~q.joins_to_dim_plan.astype(bool)][
        ["state_code", "issuer_id", "plan_id", "quality_rating_status", "overall_rating_value"]]
    orphans = orphans.sort_values(list(orphans.columns), na_position="last").head(25)
    assert collected(reports.unjoined_quality_rows(spark, root)) == rows(orphans)


def test_issuer_reports_and_kpis(spark, root, marts):
    d = marts["dim_issuer"]
    per = d.groupby("state_code").issuer_key.nunique()
    got = collected(reports.issuer_presence(spark, root, threshold=1))
    assert sorted((s, c) for s, c, _ in got) == sorted((s, int(c)) for s, c in per.items())
    assert {n for _, _, n in got} == {int((per > 1).sum())}
    p = marts["dim_plan"]
    plans = p.groupby(["state_code", "issuer_id", "metal_level"], dropna=False).size()
    got = {(r.state_code, r.issuer_id, r.metal_level): r for r in reports.issuer_premium_position(spark, root).collect()}
    assert {k: r.plan_count for k, r in got.items()} == {k: int(v) for k, v in plans.items()}
    prem = marts["fact_premium"].merge(p[["plan_key", "metal_level"]], on="plan_key")
    means = prem.groupby(["state_code", "issuer_id", "metal_level"]).monthly_premium.mean()
    for key, value in means.items():
        assert math.isclose(got[key].average_monthly_premium, value, rel_tol=1e-9)
    kpis = dict(collected(reports.warehouse_kpis(spark, root)))
    g = marts["dim_geography"]
    assert kpis["total_plans"] == len(p)
    assert kpis["total_issuers"] == len(d)
    assert kpis["total_states"] == p.state_code.nunique()
    assert kpis["total_geographies"] == len(g)
    assert kpis["service_area_geographies"] == int((g.geography_type == COUNTY).sum())
    assert kpis["rating_area_geographies"] == int((g.geography_type == "rating_area").sum())
    raw = sum(spark.read.parquet(f"{root}/{t}.parquet").count() for t in (
        "plan_rates", "plan_attributes", "benefit_cost_sharing", "service_area_counties", "plan_crosswalk",
        "quality_ratings"))
    assert kpis["raw_rows"] == raw


def test_cost_sharing_detail_keeps_covered_rows(spark, root, marts):
    f = marts["fact_benefit_cost_sharing"]
    got = reports.cost_sharing_detail(spark, root)
    covered = f[f.is_covered_flag.fillna(False).astype(bool)]
    keys = ["state_code", "issuer_id", "plan_id", "benefit_name"]
    assert {tuple(r) for r in got.select(keys).collect()} == set(covered[keys].itertuples(index=False, name=None))
    assert got.count() == got.distinct().count() >= covered[keys].drop_duplicates().shape[0]
    assert "copay_in_network_tier_1" in got.columns and "coinsurance_out_of_network" in got.columns
