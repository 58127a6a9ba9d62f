"""Hard negatives against scores of every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives
from tarmac.sources.tables import read_named

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, is_anchor, positives=5, negatives=10):
    usable = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and vector and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(vec_id, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = []
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, other_label)
                        for i, (other_label, other) in usable.items() if i != anchor)
        for positive, positive_id, _ in [row for row in scored if row[2] == label][:positives]:
            near = [(i, -s) for s, i, other in scored if other != label and -30 * positive <= -100 * s <= -90 * positive]
            found += [(anchor, positive_id, rank, i, -positive, s) for rank, (i, s) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.fixture
def rows():
    """Made-up vectors: clusters, exact copies, ties, and rows that can't take part."""
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    found = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)], rng.randrange(3)) for i in range(400)]
    found += [(400 + i, found[7][1], i % 3) for i in range(60)]
    found += [(500 + i, [float(rng.randint(-1, 1)) for _ in range(6)], i % 3) for i in range(60)]
    return found + [(600, None, 1), (601, [1.0, None] + [0.0] * 4, 1), (602, [math.nan] + [1.0] * 5, 1), (603, [1.0] * 6, None),
                    (604, [math.inf] + [1.0] * 5, 1), (None, [1.0] * 6, 1), (605, [], 1)]


@pytest.mark.parametrize("shard_rows, block_rows", [(50_000, 4096), (100, 16)])
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, rows, shard_rows, block_rows):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "ROWS", block_rows)
    table = spark.createDataFrame([(*row, "extra") for row in rows + rows[:20]], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(row) for row in found) == expected(rows, lambda i: i % 10 == 0)


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_long_vectors_have_exact_scores(spark):
    # Scores beyond what single or double precision holds, made up for the test.
    rng = random.Random(1)
    for size in (100.0, 900_000.0):
        rows = [(i, [size * rng.random() for _ in range(4)], i % 2) for i in range(80)]
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
        assert sorted(tuple(row) for row in found) == expected(rows, lambda i: i % 10 == 0)


def test_stored_vectors(spark, sf0001):
    table = read_named(spark, sf0001, "embeddings").select("vec_id", "embedding", "label")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 100 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(row) for row in found.collect()) == expected([tuple(row) for row in table.collect()], lambda i: i % 100 == 0)


def test_the_index_leaves_far_cells_unread(monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(8, 8)) * 1000
    vectors = np.floor(np.repeat(centres, 200, axis=0) + rng.normal(size=(1600, 8)) * 10)
    books = hard_negatives.codebook(vectors[:, :4]), hard_negatives.codebook(vectors[:, 4:])
    index = hard_negatives.MultiIndex(np.arange(1600), np.zeros(1600, np.int64), vectors, books)
    scored, score = [], index._score
    monkeypatch.setattr(index, "_score", lambda best, asking, part, *rest: (scored.append(len(asking) * (part.stop - part.start)),
                                                                            score(best, asking, part, *rest)))
    monkeypatch.setattr(hard_negatives, "ROWS", 256)
    everything = np.full((8, 1), np.inf)
    ids = np.arange(0, 1600, 200)
    slot, found, _ = index.search(ids, np.zeros(8, np.int64), vectors[ids], -everything, everything, True, 5)
    products = vectors[ids] @ vectors.T
    products[np.arange(8), ids] = -np.inf
    assert np.array_equal(found.reshape(8, 5), -np.sort(-products, axis=1)[:, :5])
    assert sum(scored) < 8 * 1600 / 2
