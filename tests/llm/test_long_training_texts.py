"""Very long labelled documents are learned from whole."""

from __future__ import annotations

import numpy as np

from tessera.llm.quality import fit_quality, score_quality
from tessera.llm.quality import _in_parts


def test_all_passages_count():
    passages = np.arange(20.0).reshape(10, 2)
    assert _in_parts(passages, 10) is passages
    assert _in_parts(passages, 5).tolist() == [[1, 2], [5, 6], [9, 10], [13, 14], [17, 18]]
    assert np.isclose(_in_parts(np.ones((1003, 2)), 400), 1).all()


def test_long_documents_alone_teach_the_model(spark):
    # made-up texts of 500 passages: ordinary words against signs
    good, bad = ("plain words in a row " * 6400, "#$% 12 !! " * 10700)
    docs = spark.createDataFrame([(k, good if k % 2 else bad) for k in range(1, 13)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 13)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert min(scores[k] for k in scores if k % 2) > 0.8 and max(scores[k] for k in scores if k % 2 == 0) < 0.2
