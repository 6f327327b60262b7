"""File manifests and their verification on small written tables, and the mart test suite on the smallest tables."""

from __future__ import annotations

import glob
import hashlib
import os
import shutil

from pyspark.sql import functions as F

from tessera.plans import quality
from tessera.sources import file_manifest, verify_manifest

from tables_folder import data_root

SCHEMA = "id int, name string"


def _part_files(root, name):
    return sorted(p for p in glob.glob(os.path.join(root, f"{name}.parquet", "*")) if not os.path.basename(p).startswith((".", "_")))


def test_manifest_hashes_every_part_file(spark, tables):
    root = tables({"alpha": ([(1, "a"), (2, None)], SCHEMA), "beta": ([(3, "c")], SCHEMA)})
    got = {r.relative_path: r for r in file_manifest(spark, root, ["alpha", "beta"]).collect()}
    expected = {}
    for name in ("alpha", "beta"):
        for path in _part_files(root, name):
            data = open(path, "rb").read()
            expected[os.path.relpath(path, root)] = (name, len(data), hashlib.sha256(data).hexdigest())
    assert set(got) == set(expected)
    for rel, (name, size, sha) in expected.items():
        assert (got[rel].table_name, got[rel].size_bytes, got[rel].sha256) == (name, size, sha)


def test_verify_manifest_reports_first_failing_status(spark, tables, tmp_path):
    root = tables({"alpha": ([(1, "a")], SCHEMA), "beta": ([(2, "b")], SCHEMA), "gamma": ([(3, "c")], SCHEMA)})
    names = ["alpha", "beta", "gamma"]
    expected = file_manifest(spark, root, names)
    copy = str(tmp_path / "copy")
    # Copy without the local filesystem's checksum files, as to a store that keeps none.
    shutil.copytree(root, copy, ignore=shutil.ignore_patterns(".*.crc"))
    # Damage the copy on purpose: grow one file, flip a byte of another, delete a third.
    with open(_part_files(copy, "alpha")[0], "ab") as f:
        f.write(b"\0")
    beta = _part_files(copy, "beta")[0]
    data = bytearray(open(beta, "rb").read())
    data[len(data) // 2] ^= 0xFF
    open(beta, "wb").write(bytes(data))
    os.remove(_part_files(copy, "gamma")[0])
    # An extra file only in the copy is ignored.
    shutil.copy(_part_files(copy, "alpha")[0], os.path.join(copy, "alpha.parquet", "part-extra.parquet"))

    actual = file_manifest(spark, copy, names)
    status = {r.table_name: r.status for r in verify_manifest(expected, actual).collect()}
    assert status == {"alpha": "size-mismatch", "beta": "sha256-mismatch", "gamma": "missing"}
    same = {r.status for r in verify_manifest(expected, expected).collect()}
    assert same == {"ok"}


def test_check_suite_agrees_with_single_tests(spark):
    root = data_root("sf0.001")
    suite = {r.test_name: r for r in quality.check_suite(spark, root).collect()}

    unique = {
        (r.table_name, r.column_name): r["count"]
        for r in quality.check_unique_mart_keys(spark, root).groupBy("table_name", "column_name").count().collect()
    }
    for table, column in quality.MART_KEYS:
        assert suite[f"unique_{table}_{column}"].violations == unique.get((table, column), 0)

    nulls = {(r.table_name, r.column_name): r.null_rows for r in quality.check_not_null_keys(spark, root).collect()}
    for table, column in quality.MART_KEYS:
        assert suite[f"not_null_{table}_{column}"].violations == nulls.get((table, column), 0)

    orphans = {
        (r.child_table, r.child_column): r["count"]
        for r in quality.check_fact_relationships(spark, root).groupBy("child_table", "child_column").count().collect()
    }
    for child, column, _, _ in quality.RELATIONSHIPS:
        assert suite[f"relationships_{child}_{column}"].violations == orphans.get((child, column), 0)

    assert suite["non_negative_fact_premium_monthly_premium"].violations == quality.check_non_negative_premiums(spark, root).count()
    assert suite["accepted_values_dim_plan_metal_level"].violations == quality.check_accepted_metal_levels(spark, root).count()
    assert suite["flagged_joins_fact_plan_quality_rating"].violations == quality.check_quality_join_flags(spark, root).count()

    rows = list(suite.values())
    passing = sum(r.status == "pass" for r in rows)
    assert all((r.status == "pass") == (r.violations == 0) for r in rows)
    assert {(r.tests_passing, r.tests_declared) for r in rows} == {(passing, len(rows))}


def test_dataset_manifest_covers_input_tables(spark):
    root = data_root("sf0.001")
    m = quality.file_manifest(spark, root)
    tables = {r.table_name for r in m.select("table_name").distinct().collect()}
    assert tables == set(quality.MANIFEST_TABLES)
    assert m.where(F.length("sha256") != 64).count() == 0
