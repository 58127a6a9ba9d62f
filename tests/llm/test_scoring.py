"""Quality, language, toxicity and mixing against brute force, held-out rows and quotients one by one."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import language_id, mixing, quality, toxicity


def test_repeated_words_match_a_plain_count():
    rng = random.Random(0)
    for size in (0, 4, 5, 6, 30, 200):
        for letters in ("ab", "abcdefgh"):
            words = rng.choices(letters, k=size)
            runs = [tuple(words[i:i + 5]) for i in range(size - 4)]
            counts = Counter(runs)
            covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
            assert quality.repeated_words(words) == len(covered)


def test_quality_verdict_does_not_depend_on_the_order(spark):
    # Made-up texts: prose, symbols, one repeated line, too few words.
    prose = " ".join(f"word{i} and" for i in range(40))
    texts = [prose, "a# b$ c% " * 3 + prose.replace(" ", "| "), "few words", None, "", prose + "\n" + prose]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, kept string")
    kept = {row.doc_id: row.kept for row in quality.judge(docs).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False}
    assert {row.doc_id: row.kept for row in quality.judge(docs, rules=quality.RULES[::-1]).collect()} == kept
    assert quality.judge(docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    # Made-up languages with their own syllables.
    syllables = {"xa": ["ta", "ri", "mo", "sen"], "xb": ["ul", "gre", "tz", "och"], "xc": ["ño", "qui", "ela", "dor"]}
    rng = random.Random(1)
    rows = [(lang, " ".join("".join(rng.choices(parts, k=3)) for _ in range(rng.randint(5, 60)))) for lang, parts in syllables.items() for _ in range(40)]
    labelled = spark.createDataFrame(rows[::2] + [(None, "taritari"), ("xa", None)], "lang string, text string")
    prototypes = language_id.learn_prototypes(labelled)
    assert list(prototypes) == ["xa", "xb", "xc"]
    asked = spark.createDataFrame(rows[1::2] + [("und", None), ("und", ""), ("und", "12 !?")], "lang string, text string")
    found = asked.select("lang", language_id.language(F.col("text"), prototypes).alias("f")).collect()
    assert all(row.lang == row.f.lang and 0 <= row.f.score <= 1 for row in found)
    assert {row.f.lang for row in asked.select(language_id.language(F.col("text"), {}).alias("f")).collect()} == {"und"}


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(2)
    for _ in range(50):
        votes = [rng.randint(0, 1000) for _ in range(rng.randint(1, 9))]
        seats, given = rng.randint(0, 300), [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * given[i] + 1), -i))
            given[best] += 1
        assert mixing.sainte_lague(votes, seats) == given


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randint(1, 4) for _ in range(rng.randint(0, 300))), rng.choice(["a", "a", "a", "b", "ç", None]), i) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None, None, 0), (5, rows[5][1], rows[5][2], 0)], "doc_id long, text string, source string, size long")
    first = mixing.mix(docs).toPandas()
    assert first[(first.doc_id == 5)].taken.nunique() == 1
    assert len(first) == 402 and (first.taken <= 2 * first["size"]).all()
    assert np.isclose(first.groupby("target").size().index.values.sum(), 1.5 * first["size"].sum())
    for target, group in first.groupby("target"):
        assert abs(group.taken.sum() - target) <= max(2, 0.02 * target)
    again = mixing.mix(docs.repartition(7)).toPandas()
    order = ["doc_id", "draw", "taken"]
    assert first[order].sort_values(order).values.tolist()[:400] == again[order].sort_values(order).values.tolist()[:400]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == first.taken.sum()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_small_sources_meet_their_targets(spark):
    rows = [(i, "w " * 1000, "big", 1) for i in range(50)] + [(100, "w " * 23, "small", 1), (101, "w", "tiny", 1), (102, "", "none", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, number int")
    found = mixing.mix(docs).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(row.taken - row.target) <= max(1, 0.02 * row.target) for row in found) and len(found) == 4
    # A column named like one the mix makes for itself does no harm.
    assert mixing.mixed_documents(docs).where("source = 'small'").collect() == [(100, "w " * 23, "small", 1)] * 2


def test_many_short_texts_of_many_letters(spark):
    """Made-up texts whose letter triples hardly repeat."""
    rng = random.Random(0)
    texts = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(40)) for _ in range(10_000)]
    found = np.concatenate(list(language_id.profiles(texts + ["abc" * 1000])))
    assert found.shape == (10_001, language_id.DIMENSIONS)
    for i in (0, 777, 9_999, 10_000):
        assert np.array_equal(found[i], next(language_id.profiles([(texts + ["abc" * 1000])[i]]))[0])


def test_gradients_match_small_changes():
    rng = np.random.default_rng(0)
    weights = toxicity.new_weights(1)
    vectors, there = rng.normal(size=(5, 3, toxicity.INPUTS)), np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 0, 0], [1, 0, 0]], float)
    labels, importance = np.array([1.0, 0.0, 1.0]), np.ones(3)
    _, found, _ = toxicity.gradients(vectors, there, labels, importance, weights)
    for name, gradient in found.items():
        at = tuple(rng.integers(0, n) for n in weights[name].shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[name][at] += step
            losses.append(toxicity.gradients(vectors, there, labels, importance, weights)[0])
        weights[name][at] += 1e-5
        assert np.isclose((losses[0] - losses[1]) / 2e-5, gradient[at], atol=1e-7)


@pytest.fixture(scope="module")
def harsh():
    # Made-up texts; "grobian" stands for an insult.
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices(["ta", "ri", "mo", "sen", "lu"], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 150))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "grobian"
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_toxic_texts_are_found_among_held_out_ones(spark, harsh):
    texts, labels = harsh
    model = toxicity.train(texts[:300], labels[:300], steps=150)
    rows = spark.createDataFrame([*zip(texts[300:], labels[300:]), (None, 0), ("", 0)], "text string, label int")
    found = rows.select("label", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all(0 <= row.score <= 1 for row in found)
    assert np.mean([(row.score >= 0.3) == row.label for row in found]) > 0.95


def test_labels_of_one_kind_give_one_score():
    for labels in ([], [1, 1], [0]):
        scores = toxicity.train(["a b"] * len(labels), labels).scores(["x", None, "a b c"])
        assert len(set(scores.tolist())) == 1 and 0 <= scores[0] <= 1


def test_toxicity_is_learned_from_up_to_8000_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: len(texts))
    rows = spark.range(9000).selectExpr("id AS doc_id", "'a text' AS text", "id % 2 AS toxic")
    assert toxicity.learn(rows.limit(6000)) == 6000
    assert toxicity.learn(rows) == 8000
