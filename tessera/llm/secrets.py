"""Secrets in texts: strings of known forms, and strings that look random.

Known forms are found by patterns. Other long runs of key characters are weighed by two character Markov models, one of
random strings and one of ordinary identifiers; a run whose log-likelihood ratio favours the random model is reported.
Everything runs as built-in functions on Spark columns.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored


@dataclass(frozen=True)
class Form:
    """A kind of secret: its pattern, and how many characters of which group a match needs."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Form("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Form("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Runs that the Markov models judge, and the shorter ones that they learn from.
RUN = Form("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
IDENTIFIER = r"[A-Za-z0-9+/_=-]{8,}"
#: At most this many documents give labelled strings to learn from.
TRAINING_ROWS = 2000

#: Transitions are kept for the printable ASCII characters.
_FIRST, _LETTERS = 32, 95
#: Texts with more matches of a pattern than this are taken apart into rows.
CROWDED = 1024
_KEYS = ("text_key", "check_key")
_SPAN = "array<struct<start:int,end:int,place:int,kind:string>>"


def _matches(text: Column, form: Form) -> Column:
    """All matches, each with the number of characters since the one before."""
    matches = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0))
    between = F.split(text, form.pattern, -1)
    return F.zip_with(matches, F.slice(between, 1, F.size(matches)), lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")))


def _fits(match: Column, form: Form, accept=None) -> Column:
    part = F.regexp_extract(match, form.pattern, form.group) if form.group else match
    fits = F.length(part) >= form.least
    return fits & accept(match) if accept else fits


def _span(start: Column, end: Column, place: int) -> Column:
    kind = (*FORMS, RUN)[place].kind
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), F.lit(place).alias("place"), F.lit(kind).alias("kind"))


def _found(text: Column, form: Form, place: int, accept=None) -> Column:
    """Spans of all matches, in code points. Texts between and within matches give their places by their lengths."""

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        spans = F.concat(state["spans"], F.array(_span(start, end, place)))
        return F.struct(end.alias("at"), F.when(_fits(pair["match"], form, accept), spans).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(form.pattern), F.aggregate(_matches(text, form), start, step, lambda state: state["spans"])).otherwise(none)


def _found_in_rows(texts: DataFrame, form: Form, place: int, accept=None) -> DataFrame:
    """(text_key, check_key, span) of all matches. Each match is a row here, so time grows with their number only."""
    rows = texts.select(*_KEYS, F.explode(F.transform(_matches(F.col("text"), form), lambda x, at: F.struct(at.alias("at"), x.alias("x")))).alias("m"))
    size = F.length("m.x.match")
    end = F.sum(F.col("m.x.gap") + size).over(Window.partitionBy(*_KEYS).orderBy("m.at"))
    return rows.withColumn("end", end).where(_fits(F.col("m.x.match"), form, accept)).select(*_KEYS, _span(F.col("end") - size, F.col("end"), place).alias("span"))


def _spans_of_crowded(texts: DataFrame, accept=None) -> DataFrame:
    """(text_key, check_key, spans) of texts with very many matches, by the same rules as for all others."""
    base = [_found_in_rows(texts, form, place) for place, form in enumerate(FORMS)]
    found = functools.reduce(DataFrame.unionByName, base if accept is None else [*base, _found_in_rows(texts, RUN, len(FORMS), accept)])
    by_start, from_end = (Window.partitionBy(*_KEYS).orderBy(order) for order in (F.asc("span.start"), F.desc("span.start")))
    is_base = F.col("span.place") < len(FORMS)
    # of the known spans, the one that reaches furthest among those before, and the next one after, decide
    before = F.max(F.when(is_base, F.col("span.end"))).over(by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(F.when(is_base, F.col("span.start"))).over(from_end.rangeBetween(Window.unboundedPreceding, -1))
    free = (F.coalesce(before, F.lit(0)) <= F.col("span.start")) & (F.coalesce(after, F.col("span.end")) >= F.col("span.end"))
    kept = found.select(*_KEYS, "span", (is_base | free).alias("kept")).where("kept")
    return kept.groupBy(*_KEYS).agg(F.array_sort(F.collect_list("span")).alias("spans"))


def labelled_strings(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(value, random) from at most ``rows`` different texts, chosen by their hash.

    Ordinary identifiers are the runs of key characters in documents without a secret of a known form. Random strings are
    the secrets of known forms, and digests of the documents, written in base 64 and in hexadecimal.
    """
    known = [F.transform(F.regexp_extract_all("text", F.lit(f.pattern), F.lit(f.group)), lambda x: x) for f in FORMS]
    hashed = docs.where(F.length("text") > 0).select("text", F.xxhash64("text").alias("hash"))
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(rows)
    sample = hashed.join(F.broadcast(chosen), "hash", "left_semi").dropDuplicates(["hash"]).select("text")
    sample = sample.withColumn("secrets", F.filter(F.concat(*known), lambda x: F.length(x) >= RUN.least))
    digest = F.sha2("text", 256)
    digests = F.array(F.base64(F.unhex(digest)), digest)
    random = sample.select(F.explode(F.concat("secrets", digests)).alias("value"), F.lit(1).alias("random"))
    clean = sample.where(F.size("secrets") == 0)
    ordinary = clean.select(F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))).alias("value"), F.lit(0).alias("random"))
    return random.unionByName(ordinary)


def _transitions(value: Column) -> Column:
    """Numbers of the transitions between neighbouring characters."""
    codes = F.transform(F.split(value, ""), lambda x: F.least(F.greatest(F.ascii(x) - _FIRST, F.lit(0)), F.lit(_LETTERS - 1)))
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * _LETTERS + b)


def letter_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of each transition, random against ordinary, from labelled strings (value, random)."""
    pairs = strings.where(F.length("value") > 1).select("random", F.explode(_transitions(F.col("value"))).alias("pair"))
    counts = {0: [0.0] * _LETTERS**2, 1: [0.0] * _LETTERS**2}
    for random, pair, n in pairs.groupBy("random", "pair").count().collect():  # two rows per transition at most
        counts[random][pair] += n

    def chances(table: list[float]) -> list[float]:
        """Log probability of each transition; where few were seen, the frequency of the second character decides."""
        rows = [sum(table[k : k + _LETTERS]) for k in range(0, _LETTERS**2, _LETTERS)]
        shares = [(sum(table[k::_LETTERS]) + 0.5) / (sum(rows) + 0.5 * _LETTERS) for k in range(_LETTERS)]
        return [math.log((n + 2 * shares[k % _LETTERS]) / (rows[k // _LETTERS] + 2)) for k, n in enumerate(table)]

    return [round(a - b, 3) for a, b in zip(chances(counts[1]), chances(counts[0]))]


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, margin: float = 0.5, crowded: int = CROWDED) -> DataFrame:
    """Spans of secrets in whole texts: doc_id, and spans as an array of (start, end, place, kind) by start, then kind.

    Positions count code points; the end is exclusive. Matches of one form don't overlap, those of different forms may.
    With ``ratios`` from letter_ratios, runs that look random by ``margin`` per transition are added as kind ``random``
    where they touch no other span. Null and empty texts have no spans. One row comes out per input row, repeated rows
    included; other columns are ignored. Texts with more than ``crowded`` matches of a form are taken apart into rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # a match has twelve characters at least, so most texts are told by their length
    most = F.greatest(*(F.size(F.regexp_extract_all("text", F.lit(form.pattern), F.lit(0))) for form in (*FORMS, RUN)))
    is_crowded = F.when(F.octet_length("text") > 12 * crowded, most > crowded).otherwise(False)
    looks_random = None if ratios is None else _looks_random(ratios, margin)
    # one pass over the texts: those with few matches get their spans, the others are kept for later
    parts = texts.withColumn("whole", F.when(is_crowded, F.col("text"))).withColumn("text", F.when(F.col("whole").isNull(), F.col("text")).otherwise(""))
    few = parts.select("doc_id", "text", "whole", F.concat(*(_found(F.col("text"), f, k) for k, f in enumerate(FORMS))).alias("base"))
    if looks_random is None:
        few = few.select("doc_id", "whole", F.array_sort("base").alias("spans"))
    else:
        more = few.select("doc_id", "whole", "base", _found(F.col("text"), RUN, len(FORMS), looks_random).alias("more"))
        apart = F.filter("more", lambda x: ~F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
        few = more.select("doc_id", "whole", F.array_sort(F.concat("base", apart)).alias("spans"))
    few = stored(few)
    keys = {"text_key": F.xxhash64("text"), "check_key": F.xxhash64(F.lit("second"), "text")}
    many = few.where("whole is not null").select("doc_id", F.col("whole").alias("text")).withColumns(keys)
    spans = _spans_of_crowded(many.dropDuplicates(_KEYS), looks_random)
    found = many.drop("text").join(spans, list(_KEYS), "left").select("doc_id", F.coalesce("spans", F.array().cast(_SPAN)).alias("spans"))
    return few.where("whole is null").select("doc_id", "spans").unionByName(found)


def _looks_random(ratios: list[float], margin: float):
    """A test whether a run is likelier among random strings, by ``margin`` per transition."""
    table = F.split(F.lit(" ".join(map(str, ratios))), " ").cast("array<double>")

    def test(run: Column) -> Column:
        total = F.aggregate(_transitions(run), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
        return total > margin * (F.length(run) - 1)

    return test
