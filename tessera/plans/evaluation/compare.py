"""Comparing answer runs with gold result tables, and checking answers, SQL text and support labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions import cell_number, cell_text, numbers_close
from tessera.plans.evaluation.cells import Comparison
from tessera.plans.evaluation.pairing import compare_tables
from tessera.plans.marketplace.warehouse import MART_NAMES
from tessera.sources.tables import read_table

ROUND_SCORE = 6
ROUND_ERROR = 8


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def match_results_of(runs: DataFrame, questions: DataFrame) -> DataFrame:
    """Strict and rank match of each ok run. Both tables of a run lie in one row, so only runs and gold answers are joined."""

    def cells(name: str) -> Column:
        return F.transform(name, lambda x: F.struct(x["row_idx"], x["col_idx"], x["col_name"], cell_number(x["value"]).alias("number"), cell_text(x["value"]).alias("text")))

    ok = runs.where(F.col("status") == "ok").select("run_id", "question_id", cells("rows").alias("found"))
    gold = questions.select("question_id", cells("gold_rows").alias("gold"))
    return ok.join(gold, "question_id", "left").select("run_id", "question_id", "found", "gold").mapInArrow(
        compare_tables, "run_id long, question_id string, strict_match boolean, rank_match boolean"
    )


def match_results(spark: SparkSession, root: str) -> DataFrame:
    """For each ok run: result equals gold in any row order (strict) and in the same order (rank)."""
    return match_results_of(read_table(spark, root, "answer_runs"), read_table(spark, root, "eval_questions"))


def _overlap(c: Comparison, k: int | None) -> DataFrame:
    p = c.keyed_pred
    g = c.keyed_gold
    if k is not None:
        p = p.where(F.col("row_rank") <= k)
        g = g.where(F.col("row_rank") <= k)
    pk = p.select("run_id", "key").distinct().withColumn("in_p", F.lit(1))
    gk = g.select("run_id", "key").distinct().withColumn("in_g", F.lit(1))
    both = pk.join(gk, ["run_id", "key"], "full_outer").groupBy("run_id").agg(
        F.count("in_p").alias("n_p"),
        F.count("in_g").alias("n_g"),
        F.count_if(F.col("in_p").isNotNull() & F.col("in_g").isNotNull()).alias("n_both"),
    )
    out = c.ok_runs.select("run_id").join(both, "run_id", "left").fillna(0, ["n_p", "n_g", "n_both"])
    precision = _ratio(F.col("n_both"), F.col("n_p"))
    recall = _ratio(F.col("n_both"), F.col("n_g"))
    jaccard = _ratio(F.col("n_both"), F.col("n_p") + F.col("n_g") - F.col("n_both"))
    return out.select("run_id", precision.alias("precision"), recall.alias("recall"), jaccard.alias("jaccard"))


def group_overlap_of(c: Comparison) -> DataFrame:
    o = _overlap(c, None)
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
    return o.select(
        "run_id",
        F.round(p, ROUND_SCORE).alias("group_precision"),
        F.round(r, ROUND_SCORE).alias("group_recall"),
        F.round(f1, ROUND_SCORE).alias("group_f1"),
        F.round("jaccard", ROUND_SCORE).alias("group_jaccard"),
    )


def group_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and Jaccard of the distinct dimension keys of each ok run against gold."""
    return group_overlap_of(Comparison.read(spark, root))


def top_k_overlap_of(c: Comparison, k: int = 10) -> DataFrame:
    o = _overlap(c, k)
    return o.select(
        "run_id",
        F.round("precision", ROUND_SCORE).alias("top_k_precision"),
        F.round("recall", ROUND_SCORE).alias("top_k_recall"),
        F.round("jaccard", ROUND_SCORE).alias("top_k_jaccard"),
    )


def top_k_overlap(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Overlap of the keys in the first k rows of each ok run and of gold."""
    return top_k_overlap_of(Comparison.read(spark, root), k)


def _numeric_pairs(c: Comparison) -> tuple[DataFrame, DataFrame]:
    """Compared number pairs per run, and per-run flags for predicted keys missing from gold."""
    a = c.alignment
    sizes = c.sizes.select("run_id", "pred_rows", "gold_rows")
    keyed_runs = a.where(F.size("pred_dims") > 0).select("run_id")
    # keyed pairing: the last gold row (by row_idx) of each key wins
    last_gold = c.keyed_gold.groupBy("run_id", "key").agg(F.max_by("m", "row_idx").alias("gm"))
    kp = c.keyed_pred.join(keyed_runs, "run_id", "left_semi").select("run_id", "key", F.col("m").alias("pm"))
    keyed = kp.join(last_gold, ["run_id", "key"], "left")
    missing = keyed.groupBy("run_id").agg(F.count_if(F.col("gm").isNull()).alias("missing_keys"))
    # positional pairing when neither side has a dimension column and the row counts agree
    dims = c.pred_roles.select("run_id", "is_dim").unionByName(c.gold_roles.select("run_id", "is_dim")).where("is_dim")
    pos_runs = a.join(dims, "run_id", "left_anti").join(sizes, "run_id").where(
        F.col("pred_rows") == F.col("gold_rows")
    ).select("run_id", "question_id")
    pp = c.pred_rows.join(pos_runs.select("run_id"), "run_id", "left_semi").select(
        "run_id", "row_rank", F.col("m").alias("pm")
    )
    gp = c.gold_rows.join(pos_runs, "question_id").select("run_id", "row_rank", F.col("m").alias("gm"))
    positional = pp.join(gp, ["run_id", "row_rank"])
    paired = keyed.where(F.col("gm").isNotNull()).select("run_id", "pm", "gm").unionByName(
        positional.select("run_id", "pm", "gm")
    )
    pairs = paired.join(a.select("run_id", "measure_pairs"), "run_id").select(
        "run_id", "pm", "gm", F.explode("measure_pairs").alias("mp")
    )
    nums = pairs.select(
        "run_id",
        cell_number(F.try_element_at("pm", F.col("mp.pred_col"))).alias("p"),
        cell_number(F.try_element_at("gm", F.col("mp.gold_col"))).alias("g"),
    ).where(F.col("p").isNotNull() & F.col("g").isNotNull())
    return nums, missing


def numeric_error_of(c: Comparison) -> DataFrame:
    nums, _ = _numeric_pairs(c)
    p, g = F.col("p"), F.col("g")
    diff = F.abs(p - g)
    denom = F.abs(p) + F.abs(g)
    errs = nums.groupBy("run_id").agg(
        F.avg(diff / F.greatest(F.abs(g), F.lit(1e-12))).alias("mre"),
        F.max(diff / F.greatest(F.abs(g), F.lit(1e-12))).alias("xre"),
        F.avg(diff).alias("mae"),
        F.avg(F.when(denom == 0, 0.0).otherwise(2 * diff / denom)).alias("smape_"),
        F.count(F.lit(1)).alias("compared_values"),
    )
    out = c.ok_runs.select("run_id").join(errs, "run_id", "left")
    return out.select(
        "run_id",
        F.round("mre", ROUND_ERROR).alias("mean_relative_error"),
        F.round("xre", ROUND_ERROR).alias("max_relative_error"),
        F.round("mae", ROUND_ERROR).alias("mean_absolute_error"),
        F.round("smape_", ROUND_ERROR).alias("smape"),
        "compared_values",
    )


def numeric_error(spark: SparkSession, root: str) -> DataFrame:
    """Relative, absolute and symmetric percentage errors of predicted numbers against gold."""
    return numeric_error_of(Comparison.read(spark, root, materialize=True))


def compatible_match_of(c: Comparison) -> DataFrame:
    nums, missing = _numeric_pairs(c)
    eq = nums.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("compared"), F.bool_and(numbers_close(F.col("p"), F.col("g"))).alias("all_equal")
    )
    out = c.sizes.join(eq, "run_id", "left").join(missing, "run_id", "left")
    ok = (
        (F.col("pred_rows") == F.col("gold_rows"))
        & (F.coalesce("missing_keys", F.lit(0)) == 0)
        & (F.coalesce("compared", F.lit(0)) > 0)
        & F.coalesce("all_equal", F.lit(False))
    )
    return out.select("run_id", ok.alias("compatible_match"))


def compatible_match(spark: SparkSession, root: str) -> DataFrame:
    """Same row count, every predicted key in gold, and every compared number equal (at least one)."""
    return compatible_match_of(Comparison.read(spark, root, materialize=True))


# A number as written in prose: optional sign and '$', digits with thousands commas, decimals, '%'.
NUMBER_IN_TEXT = r"(?<![A-Za-z0-9_])[-+]?\$?\d[\d,]*(?:\.\d+)?%?"
CLAIM_TOLERANCE = 1e-4


def claim_faithfulness_of(runs: DataFrame) -> DataFrame:
    """Numbers stated in each answer that appear (within 1e-4) among the run's result numbers.

    Claims and evidence of a run are merged into one sorted sequence; a claim is supported when
    its nearest evidence value below or above is within tolerance. This avoids pairing every claim
    with every cell.
    """
    claims = runs.select(
        "run_id", F.explode(F.regexp_extract_all(F.col("answer"), F.lit(NUMBER_IN_TEXT), 0)).alias("t")
    ).select("run_id", cell_number("t").alias("v"), F.lit(True).alias("is_claim")).where(F.col("v").isNotNull())
    cells = runs.select("run_id", F.inline("rows")).select("run_id", "value")
    direct = cells.select("run_id", cell_number("value").alias("v")).where(F.col("v").isNotNull())
    embedded = (
        cells.where(cell_number("value").isNull() & F.col("value").isNotNull())
        .select("run_id", F.explode(F.regexp_extract_all(F.col("value"), F.lit(NUMBER_IN_TEXT), 0)).alias("t"))
        .select("run_id", cell_number("t").alias("v"))
        .where(F.col("v").isNotNull())
    )
    evidence = direct.unionByName(embedded).withColumn("is_claim", F.lit(False))
    seq = claims.unionByName(evidence).withColumn("ev", F.when(~F.col("is_claim"), F.col("v")))
    order = Window.partitionBy("run_id").orderBy("v", F.col("is_claim"))
    below = F.last("ev", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first("ev", ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    tol = CLAIM_TOLERANCE
    near = F.coalesce(numbers_close(F.col("v"), below, tol, tol), F.lit(False)) | F.coalesce(
        numbers_close(F.col("v"), above, tol, tol), F.lit(False)
    )
    scored = seq.select("run_id", "is_claim", near.alias("supported")).where("is_claim")
    per_run = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if("supported").alias("supported_claims")
    )
    out = runs.select("run_id", "answer").join(per_run, "run_id", "left").fillna(0, ["claims", "supported_claims"])
    faith = F.when(
        (F.col("claims") > 0) & F.col("answer").isNotNull(),
        F.round(F.col("supported_claims") / F.col("claims"), ROUND_SCORE),
    )
    return out.select("run_id", "claims", "supported_claims", faith.alias("faithfulness"))


def claim_faithfulness(spark: SparkSession, root: str) -> DataFrame:
    """Share of the numbers stated in each answer that appear in the run's result cells."""
    return claim_faithfulness_of(read_table(spark, root, "answer_runs"))


# Phrases that mark an answer as declining to state a result when no SQL was run.
ABSTENTION_PHRASES = (
    "cannot determine",
    "can't determine",
    "insufficient data",
    "not enough data",
    "no data",
    "data is not provided",
    "data are not provided",
)


def support_label(sql: Column, rows: Column, answer: Column) -> Column:
    low = F.lower(answer)
    marked = low.contains("unknown") | low.contains("not available")
    abstains = F.lit(False)
    for phrase in ABSTENTION_PHRASES:
        abstains = abstains | low.contains(phrase)
    with_sql = (
        F.when(F.coalesce(F.size(rows), F.lit(0)) <= 0, "unsupported_no_rows")
        .when(F.coalesce(marked, F.lit(False)), "unsupported_claim_marked")
        .otherwise("supported_by_result_rows")
    )
    without_sql = F.when(F.coalesce(abstains, F.lit(False)), "unsupported_claim_marked").otherwise("unverified")
    return F.when(sql.isNotNull(), with_sql).otherwise(without_sql)


def label_support(spark: SparkSession, root: str) -> DataFrame:
    """Support label of each run's answer from its SQL, result rows and wording."""
    runs = read_table(spark, root, "answer_runs")
    return runs.select("run_id", support_label(F.col("sql_text"), F.col("rows"), F.col("answer")).alias("support_label"))


# Statement keywords a read-only analytical query must not contain.
FORBIDDEN_KEYWORDS = ("insert", "update", "delete", "drop", "alter", "create", "attach", "copy", "pragma")
SERVICE_REQUEST_TABLES = ("fact_service_request", "dim_agency", "dim_complaint", "dim_borough")
TABLE_REFERENCE = r"(?i)\b(?:from|join)\s+([A-Za-z_][A-Za-z0-9_.]*)"
CTE_NAME = r"(?i)(?:\bwith\s+(?:recursive\s+)?|,\s*)([A-Za-z_][A-Za-z0-9_]*)\s*(?:\([^()]*\)\s*)?\bas\s*\("


def audit_query_log(spark: SparkSession, root: str) -> DataFrame:
    """Tables referenced by each logged SQL text (CTE names removed) and five safety flags.

    A regular-expression heuristic for reviewing logs, not a security control.
    """
    runs = read_table(spark, root, "answer_runs").where(F.col("sql_text").isNotNull())
    questions = read_table(spark, root, "eval_questions").select("question_id", "source_tables", "required_terms")
    sql = F.col("sql_text")
    tables = F.transform(
        F.regexp_extract_all(sql, F.lit(TABLE_REFERENCE), 1), lambda t: F.lower(F.element_at(F.split(t, r"\."), -1))
    )
    ctes = F.transform(F.regexp_extract_all(sql, F.lit(CTE_NAME), 1), lambda t: F.lower(t))
    referenced = F.array_sort(F.array_except(F.array_distinct(tables), ctes))
    allowed = F.array_union(
        F.array(*[F.lit(t) for t in (*MART_NAMES, *SERVICE_REQUEST_TABLES)]),
        F.transform(F.coalesce("source_tables", F.array().cast("array<string>")), lambda t: F.lower(t)),
    )
    forbidden = r"(?i)\b(" + "|".join(FORBIDDEN_KEYWORDS) + r")\b"
    joined = runs.join(questions, "question_id", "left")
    return joined.select(
        "run_id",
        referenced.alias("referenced_tables"),
        F.regexp_replace(sql, r"^\s+", "").rlike(r"(?i)^(select|with)\b").alias("is_select"),
        (~sql.rlike(forbidden)).alias("no_forbidden_keyword"),
        F.forall(referenced, lambda t: F.array_contains(allowed, t)).alias("allowed_tables"),
        (F.size(referenced) > 0).alias("has_table"),
        F.forall(
            F.coalesce("required_terms", F.array().cast("array<string>")),
            lambda term: F.lower(sql).contains(F.lower(term)),
        ).alias("has_required_terms"),
    )
