"""The corpus jobs over a folder of tables: each applies one operator to a whole table and returns a compact result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import encode_texts
from tessera.llm.lines import remove_repeated_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.near_vectors import near_vectors
from tessera.llm.quality import fit_quality, score_quality
from tessera.llm.repeated_passages import remove_repeated_passages
from tessera.llm.resampling import importance_resample
from tessera.llm.secrets import FORMS, find_secrets, labelled_strings, letter_ratios
from tessera.llm.tables import read
from tessera.llm.token_counts import count_tokens
from tessera.llm.top_products import top_products
from tessera.llm.toxicity import fit_toxicity, score_toxicity

VOCABULARY = "word_bpe_49k.json"
#: The vocabulary that context lengths are measured in, and such a length.
COUNTED_VOCABULARY = "byte_bpe_50k.json"
CONTEXT = 512


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    docs = read(spark, root, "documents")
    return score_quality(docs, fit_quality(docs, read(spark, root, "labels")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many of them lie in repeated passages, and a digest of the rest."""
    found = remove_repeated_passages(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    coded = encode_texts(read(spark, root, "documents"), vocabulary_path(tokenizers), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one: doc_id, text, n_lines and n_removed."""
    return remove_repeated_lines(read(spark, root, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that aren't held out."""
    docs = read(spark, root, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read(spark, root, "labels")))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of the embeddings of one label that are nearly the same."""
    return near_vectors(read(spark, root, "embeddings"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mix_sources(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one."""
    return top_products(read(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates(read(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: their number by known form, a digest of these, and all spans as kind:start:end."""
    docs = read(spark, root, "documents")
    found = find_secrets(docs, letter_ratios(labelled_strings(docs)))

    def written(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    known = F.filter("spans", lambda x: x["place"] < len(FORMS))

    def number(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    counts = [number(form.kind).alias(f"n_{form.kind}") for form in FORMS]
    return found.select("doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 512 tokens."""
    counts = count_tokens(read(spark, root, "documents"), vocabulary_path(tokenizers, COUNTED_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the longer documents, drawn by how much their words resemble the benchmark's, with their ranks."""
    drawn = importance_resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
