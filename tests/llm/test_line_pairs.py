"""Lines are compared word by word only where they may be near copies. The texts are made up."""

from __future__ import annotations

from tessera.llm import lines


def test_lines_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    compared, linked = [], lines._linked
    monkeypatch.setattr(lines, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    rows = [(k, " ".join(["always", "the", "same", "words", *(f"own{k}x{i}" for i in range(12))])) for k in range(60)]
    docs = spark.createDataFrame([*rows, (60, rows[0][1] + " more")], "doc_id long, text string")
    assert [r.doc_id for r in lines.remove_repeated_lines(docs).where("n_removed > 0").collect()] == [60]
    assert sum(compared) <= 2


def test_lines_of_repeated_words_are_told_apart_by_their_counts(spark, monkeypatch):
    compared, linked = [], lines._linked
    monkeypatch.setattr(lines, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    rows = [(k, " ".join(["administration", "notwithstanding", "characteristic", *(f"own{k}x{i // 2}" for i in range(24))])) for k in range(60)]
    # one more repeat of a word is one edit
    docs = spark.createDataFrame([*rows, (60, rows[0][1] + " own0x11")], "doc_id long, text string")
    assert [r.doc_id for r in lines.remove_repeated_lines(docs).where("n_removed > 0").collect()] == [60]
    assert sum(compared) <= 2
