"""Best products where some vectors are so long that floating-point numbers can't hold their scores."""

from __future__ import annotations

import math
import random

from tessera.llm.top_products import top_products


def test_long_vectors_take_part(spark):
    draw = random.Random(9)
    vectors = {k: [draw.uniform(-1, 1) for _ in range(3)] for k in range(40)}
    vectors |= {40: [6e5, 0.0, 1.0], 41: [6e5, 0.0, 1.015625], 42: [-4e7, 3e7, 2e7], 43: [1e30, 1.0, 0.0], 44: [0.0, 0.0, 0.0], 45: [1e30, 2.0, 0.0]}
    whole = {k: [math.floor(64 * x) for x in v] for k, v in vectors.items()}
    expected = set()
    for query in range(0, 46, 5):
        scores = [(sum(a * b for a, b in zip(whole[query], v)), k) for k, v in whole.items() if k != query]
        ranked = sorted((-max(-(2**63), min(2**63 - 1, score)), k) for score, k in scores)[:6]
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(ranked, 1)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    assert {tuple(r) for r in top_products(frame, k=6, every=5).collect()} == expected
