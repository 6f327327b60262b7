"""From raw documents to token ids: keep good texts, remove repeats, mix the sources, encode.

Each stage takes (spark, docs, root) and returns a DataFrame, which is stored and read again as the next one's docs.
``root`` is the folder of the tables; the stages read labels there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import encode_texts
from tessera.llm.lines import remove_repeated_lines
from tessera.llm.mixing import mixed_documents
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.quality import fit_quality, good_documents
from tessera.llm.queries import vocabulary_path
from tessera.llm.tables import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return good_documents(docs, fit_quality(docs, read(spark, root, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which no line is left."""
    left = remove_repeated_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    # doc_id may be null or repeated, so each row is judged under a key of its own; only equal rows share one
    found = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group"), (F.col("n_shingles") > 0).alias("_worded")).distinct()
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    first = keyed.select("doc_id", "_row").join(groups, "_row").groupBy("group", "_worded").agg(F.min(order).getField("_row").alias("_row"))
    kept = keyed.join(first.select("_row", "_worded"), "_row")
    # texts without words are no duplicates of each other
    left = kept.where("_worded").dropDuplicates(["_row"]).unionByName(kept.where("not _worded"))
    return left.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, as little-endian unsigned 32-bit integers, and the text they decode to."""
    return encode_texts(docs, vocabulary_path(), decoded=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("mixing to target weights", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the last one's result."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
