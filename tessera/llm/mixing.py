"""Mix the sources of a corpus to target weights by balanced sampling.

Every source has a target size in words. A document is taken a whole number of times, plus once more with the
fraction that is left. The cube method turns those fractions into zeros and ones: it moves the fractions of three
documents at a time along the direction that keeps both their number and their words, until one of them is settled. At
the end two documents of a source are open. They are rounded, and a few others make up for the difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import stored
from tessera.llm.words import WORD

#: Documents whose fractions are moved together. All but two of them are settled.
TOGETHER = 1000
_EDGE = 1e-9
_UNITS = "unit long, source_key long, doc_id long, size long, whole long, share double"


def targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """Add target to one row per source (source, source_size): its share of all sizes by weight.

    Sources in code point order, null last, take the weights in turn. No target exceeds ``most`` times the source's
    size; what is cut off goes to the other sources by weight. That is one level for all: each source gets the lesser
    of its cap and weight * level, and the level follows from the sources sorted by cap / weight.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))
    full = weighed.withColumn("cap", most * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = full.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    # the first source that its level doesn't fill sets the level; those after it give lower ones
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("cap", F.col("weight") * level)).select("source", "source_size", "target")


def fly(shares: list[float], sizes: list[int], draws: list[float]) -> list[float]:
    """Move fractions to 0 or 1 in threes; their sum and the sum of share * size stay. Up to two remain fractions."""
    shares = list(shares)
    held: list[int] = []
    for k, share in enumerate(shares):
        if not _EDGE < share < 1 - _EDGE:
            continue
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = held
        way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(way):
            way = (1, -1, 0)
        forth = min((1 - shares[i] if w > 0 else shares[i]) / abs(w) for i, w in zip(held, way) if w)
        back = min((shares[i] if w > 0 else 1 - shares[i]) / abs(w) for i, w in zip(held, way) if w)
        step = forth if draws[k] * (forth + back) < back else -back
        for i, w in zip(held, way):
            shares[i] += step * w
        held = [i for i in held if _EDGE < shares[i] < 1 - _EDGE]
    return [float(round(s)) if not _EDGE < s < 1 - _EDGE else s for s in shares]


def land(shares: list[float], sizes: list[int], wanted: float) -> list[float]:
    """Round the fractions that are left, then mend what this adds to or takes from the words wanted.

    A very long document stays open to the end and has no half, so shorter ones make up for it: from the longest down, each
    one is taken or left if that brings the total closer.
    """
    shares = [float(round(s)) for s in shares]
    over = sum(s * size for s, size in zip(shares, sizes)) - wanted
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        changed = over + (-sizes[k] if shares[k] else sizes[k])
        if abs(changed) < abs(over):
            over, shares[k] = changed, 1 - shares[k]
    return shares


def _settle(last: bool):
    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("unit", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
        sizes = table.column("size").to_pylist()
        seed = [int(table.column(c)[0].as_py()) & (2**63 - 1) for c in ("source_key", "unit")]
        before = table.column("share").to_pylist()
        shares = fly(before, sizes, np.random.default_rng(seed).random(len(sizes)).tolist())
        if last:
            shares = land(shares, sizes, sum(s * size for s, size in zip(before, sizes)))
        return table.set_column(table.schema.get_field_index("share"), "share", pa.array(shares, pa.float64())).select(
            [field.split()[0] for field in _UNITS.split(", ")]
        )

    return settle


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Decide how often each document is taken, so that every source comes near its target.

    Takes (doc_id, text, source) and returns, per input row: doc_id, size (words), source_size, target (of its source),
    copies (0 to ``most``), taken (size * copies) and unit, a hash of the row's id, source and text. The same input gives the
    same mix. Null and empty texts have no words. A null source is a source of its own. Rows that repeat are decided
    one by one. Other columns are ignored.
    """
    units = stored(
        docs.select(
            F.xxhash64("doc_id", "source", "text").alias("unit"),
            F.col("doc_id").cast("long").alias("doc_id"),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    goals = stored(
        targets(sizes.drop("documents"), weights, most)
        .withColumn("source_key", F.xxhash64("source", F.col("source").isNull()))
        .withColumn("times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    )
    whole = F.floor(F.col("times") + _EDGE)
    keyed = units.withColumn("source_key", F.xxhash64("source", F.col("source").isNull()))
    open_units = keyed.join(goals.select("source_key", "times"), "source_key").select(
        "unit", "source_key", "doc_id", "size", whole.alias("whole"), F.greatest(F.col("times") - whole, F.lit(0.0)).alias("share")
    )
    # groups of TOGETHER documents leave two each, so a few passes bring the largest source down to one group
    most_units, done = sizes.agg(F.coalesce(F.max("documents"), F.lit(0))).first()[0], []
    while True:
        groups = -(-most_units // TOGETHER) or 1
        group = F.pmod(F.xxhash64("unit", "doc_id", F.lit(len(done))), F.lit(groups)).alias("group")
        settled = stored(open_units.groupBy("source_key", group).applyInArrow(_settle(last=groups == 1), _UNITS))
        if groups == 1:
            done.append(settled)
            break
        done.append(settled.where("share = 0 or share = 1"))
        open_units, most_units = settled.where("share > 0 and share < 1"), 2 * groups
    decided = done[0]
    for part in done[1:]:
        decided = decided.unionByName(part)
    copies = (F.col("whole") + F.col("share")).cast("long")
    return (
        decided.join(goals.select("source_key", "source_size", "target"), "source_key")
        .select("doc_id", "size", "source_size", "target", copies.alias("copies"), "unit")
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The rows of the mix, with all their columns: each document as often as it is taken.

    Rows that repeat another in id, source and text are taken equally often: the rounded mean of their decisions.
    """
    decided = mix_sources(docs, weights, most).groupBy("unit").agg(F.round(F.avg("copies")).cast("int").alias("copies"))
    chosen = decided.where("copies > 0").select(F.col("unit").alias("_unit"), F.col("copies").alias("_copies"))
    rows = docs.withColumn("_unit", F.xxhash64("doc_id", "source", "text")).join(chosen, "_unit")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(docs[c] for c in docs.columns))
