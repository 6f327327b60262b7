"""Experiments kept as files: answer runs and gold answers as JSON documents, scored runs as JSON, and a flat CSV of the runs.

Each document is one line of text, so files of any number of documents are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.evaluation.compare import match_results_of
from tessera.sources.published import new_version, publish, published_folder
from tessera.sources.tables import read_table, write_new

_CELLS = "array<struct<row_idx:int,col_idx:int,col_name:string,value:string>>"
RUN = (
    "run_id long, experiment_id string, system string, question_id string, repeat_index int, status string, support_status string, failure_type string, "
    "sql_text string, answer string, latency_seconds double, validation array<struct<check:string,passed:boolean>>, metric_definitions array<string>, "
    f"rows {_CELLS}, input_tokens long, cached_input_tokens long, output_tokens long"
)
GOLD = f"question_id string, difficulty string, category string, question string, metrics array<string>, source_tables array<string>, gold_rows {_CELLS}"
#: Columns of the flat table of runs, in this order.
EXPORTED = ("experiment_id", "repeat_index", "system", "question_id", "status", "support_status", "latency_seconds", "answer")


def write_documents(table: DataFrame, path: str) -> str:
    """One JSON document per row. Missing values are written out, so that a document shows all fields."""
    table.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).write.mode("errorifexists").text(path)
    return path


def read_documents(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """The documents under ``path`` that fit the schema, and (value) the texts that aren't such documents.

    Fields that a document lacks are null. A list, a text that breaks off and a value of another type make it unfit.
    """
    lines = spark.read.text(path)
    parsed = lines.select("value", F.from_json("value", f"{schema}, _broken string", {"columnNameOfCorruptRecord": "_broken", "mode": "PERMISSIVE"}).alias("d"))
    is_document = F.col("value").rlike(r"^\s*\{") & F.col("d").isNotNull() & F.col("d._broken").isNull()
    fits = F.coalesce(is_document, F.lit(False))
    return parsed.where(fits).select("d.*").drop("_broken"), parsed.where(~fits).select("value")


def read_gold(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Gold answers, and (reason, documents) how many others were left out, such as lists of file names without a question_id."""
    answers, unfit = read_documents(spark, path, GOLD)
    named = F.col("question_id").isNotNull()
    left_out = answers.where(~named).select(F.lit("no question_id").alias("reason")).unionByName(unfit.select(F.lit("no document").alias("reason")))
    return answers.where(named), left_out.groupBy("reason").agg(F.count("*").alias("documents"))


def export_runs(scored: DataFrame, path: str) -> str:
    """All runs as JSON documents under ``path``/runs, and in a flat CSV table with a header under ``path``/table."""
    write_documents(scored, f"{path}/runs")
    flat = scored.select(*EXPORTED)
    flat.write.mode("errorifexists").csv(f"{path}/table", header=True, escape='"', quoteAll=True, emptyValue="", nullValue="\\N")
    return path


def compare_systems(scored: DataFrame, questions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean score of each system per difficulty and domain; ``scored`` has a score of 0 or 1 for every run.

    Repeats are averaged per question first. A question's domain is that of its metrics, ``mixed`` if they belong to several.
    """
    domains = (
        questions.select("question_id", F.explode("metrics").alias("slug"))
        .join(catalog.select("slug", "domain"), "slug")
        .groupBy("question_id")
        .agg(F.when(F.min("domain") == F.max("domain"), F.min("domain")).otherwise("mixed").alias("domain"))
    )
    kinds = questions.select("question_id", "difficulty").join(domains, "question_id", "left")
    group = ["experiment_id", "system", "difficulty", "domain"]
    means = scored.join(kinds, "question_id", "left").groupBy(*group, "question_id").agg(F.avg("score").alias("score"), F.count("*").alias("runs"))
    return means.groupBy(*group).agg(
        F.count("question_id").alias("questions"), F.sum("runs").alias("runs"), F.avg("score").alias("end_to_end_match")
    )


def rescore_experiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep all runs and gold answers as documents, score the runs from these alone, export them and compare the systems.

    Everything is published together as ``experiment``, under ``out`` or else the shared folder: ``documents``, ``export`` and ``comparison``.
    """
    folder = published_folder(spark, "experiment", out)
    version = new_version(folder)
    questions = read_table(spark, root, "eval_questions")
    write_documents(read_table(spark, root, "answer_runs"), f"{version}/documents/runs")
    write_documents(questions, f"{version}/documents/gold/answers")
    # a list of the answers lies beside them, as in a folder that people browse
    names = questions.select(F.to_json(F.array_sort(F.collect_list("question_id"))).alias("value"))
    names.write.text(f"{version}/documents/gold/list")

    runs, _ = read_documents(spark, f"{version}/documents/runs", RUN)
    gold, left_out = read_gold(spark, f"{version}/documents/gold/*")
    matches = match_results_of(runs, gold).select("run_id", "strict_match", "rank_match")
    score = F.when(F.col("strict_match"), 1.0).otherwise(0.0)
    export_runs(runs.join(matches, "run_id", "left").withColumn("score", score), f"{version}/export")
    scored, _ = read_documents(spark, f"{version}/export/runs", "experiment_id string, system string, question_id string, score double")
    write_new(compare_systems(scored, gold, read_table(spark, root, "metric_catalog")), f"{version}/comparison")
    write_new(left_out, f"{version}/left_out")
    publish(spark, folder, version)
    return spark.read.parquet(f"{version}/comparison")
