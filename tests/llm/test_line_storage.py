"""Removing repeated lines leaves no table behind that only its own steps read. The texts are made up."""

from __future__ import annotations

import pyarrow.parquet as pq

from tessera.llm.lines import remove_repeated_lines
from tessera.sources import tables


def test_words_of_lines_are_freed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "shared_base", lambda spark: str(tmp_path))
    docs = spark.createDataFrame([(1, "one two three four five six\nother"), (2, "one two three four five seven"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert rows == {1: "one two three four five six\nother", 2: "", 3: None}
    stored = {column for file in tmp_path.rglob("*.parquet") for column in pq.read_schema(file).names}
    assert "group" in stored and not stored & {"signs", "bucket", "run"}
