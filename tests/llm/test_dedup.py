"""Deduplication against comparisons of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import exact_dedup, golay, line_dedup, near_dedup, simhash
from tarmac.llm.components import components

SCHEMA = "doc_id long, text string, print string, kept string"


def smallest_reachable(nodes: list, linked) -> list:
    """For each position the smallest position that links lead to."""
    group = list(range(len(nodes)))
    for i in range(len(nodes)):
        for j in range(i):
            if linked(nodes[i], nodes[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def variants(seed: int, n: int) -> list[str]:
    """Made-up texts: long runs of random words, and copies of them with a word changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.7:
            words = rng.choice(texts).split(" ")
            words[rng.randrange(len(words))] = rng.choice("abcdef") * rng.randint(1, 3)
        else:
            words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(40, 400))]
        texts.append(" ".join(words))
    return texts


def test_fingerprints_of_parts_combine():
    rng = np.random.default_rng(0)
    for size in (0, 1, 4095, 4096, 4097, 20000):
        content = rng.integers(0, 256, size, dtype=np.uint8).tobytes()
        expected = []
        for p in exact_dedup.PRIMES:
            value = 0
            for byte in content:
                value = (value * exact_dedup.BASE + byte) % p
            expected.append(value)
        assert exact_dedup.fingerprint(content) == tuple(expected)
        cut = size // 3
        parts = exact_dedup.fingerprint(content[:cut]), exact_dedup.fingerprint(content[cut:])
        assert exact_dedup.combine(*parts, size - cut) == tuple(expected)


@pytest.mark.parametrize("collide", [False, True])
def test_exact_groups(spark, monkeypatch, collide):
    if collide:  # all texts of a length share a fingerprint; the comparison must tell them apart
        share = spark.sparkContext.broadcast(0)
        monkeypatch.setattr(exact_dedup, "_prints", _colliding(exact_dedup._prints, 2, share))
        monkeypatch.setattr(exact_dedup, "_chunks", _colliding(exact_dedup._chunks, 0, share))
    rows = [(1, "Abc"), (2, "aBC"), (3, "abd"), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "x" * 200_000), (9, "X" * 200_000), (9, "X" * 200_000), (None, "abc"), (None, "null id")]
    docs = spark.createDataFrame([(*row, "clash", None) for row in rows], SCHEMA)
    found = exact_dedup.exact_duplicates(docs).collect()
    keys = [(text or "").encode().lower() for _, text in rows]
    assert len(found) == len(rows) and sum(row.kept for row in found) == len(set(keys))
    expected = sorted((str(doc), str(max((d for d, t in rows if (t or "").encode().lower() == key and d is not None), default=None)), keys.count(key))
                      for (doc, _), key in zip(rows, keys))
    assert sorted((str(row.doc_id), str(row.keep_id), row.group_size) for row in found) == expected
    assert exact_dedup.without_copies(docs).columns == docs.columns
    assert exact_dedup.without_copies(docs).count() == len(set(keys))


def _colliding(make, place, share):
    def made(batches):
        import pyarrow as pa

        for batch in make(batches):
            columns = [pa.array([share.value] * batch.num_rows, pa.int64()) if name == "print" else batch.column(name) for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
    return made


def test_golay_neighbours_meet():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 2000)
    near, known = golay.codewords(words)
    assert known.min() == 1 and known.max() == 6
    changed, _ = golay.codewords(words ^ (1 << rng.integers(0, 23, 2000)))
    assert all(changed[i, 0] in near[i, :known[i]] for i in range(2000))


def test_all_close_fingerprints_are_linked(spark):
    rng = np.random.default_rng(1)
    prints = list(rng.integers(-2**63, 2**63, 60))
    for _ in range(500):
        flips = rng.choice(64, rng.integers(1, 7), replace=False)
        prints.append(np.int64(rng.choice(prints)) ^ np.bitwise_xor.reduce(np.uint64(1) << flips.astype(np.uint64)).view(np.int64))
    prints = sorted({int(p) for p in prints})
    found = {(row.a, row.b) for row in near_dedup.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()}
    assert found == {(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}


def test_keys_of_fingerprints_are_not_broadcast(spark, capsys):
    near_dedup.linked_fingerprints(spark.range(10).select(F.xxhash64("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Broadcast" not in plan


def test_near_duplicate_groups(spark):
    texts = [*variants(2, 120), None, "", " \n", "two words", "TWO words"]
    docs = spark.createDataFrame([(i, text, "clash", None) for i, text in enumerate(texts)] + [(None, texts[0], None, None), (5, texts[5], None, None)], SCHEMA)
    found = near_dedup.near_duplicates(docs)
    group = smallest_reachable([simhash.fingerprint(text) for text in texts], lambda a, b: (a ^ b).bit_count() <= 4)
    assert len(set(group)) < len(texts) - 20
    assert {(row.doc_id, row.component_id) for row in found.where("doc_id is not null").collect()} == set(enumerate(group))
    assert found.count() == len(texts) + 2
    kept = near_dedup.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == sorted(set(group))


def test_simhash_uses_spark_compatible_hashes(spark):
    text = "Some words of a text"
    hashes = [row[0] & (1 << 64) - 1 for row in spark.createDataFrame([("some words of a",), ("words of a text",)], "run string").select(F.xxhash64("run")).collect()]
    assert simhash.fingerprint(text) == hashes[0] & hashes[1]


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(row) for row in components(links).collect()} == {(i, 0) for i in range(201)}
    assert components(links.limit(0)).count() == 0


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def near_equal(a: str, b: str) -> bool:
    shorter = min(len(a), len(b))
    most = max(line_dedup.EDITS, shorter // line_dedup.CHARS_PER_EDIT)
    return shorter >= line_dedup.MIN_CHARS and abs(len(a) - len(b)) <= most and distance(a, b) <= most


def test_long_lines_may_differ_by_a_share_of_their_length(spark):
    rng = random.Random(4)
    # Made-up lines, and copies of them with about as many characters changed as are allowed.
    lines = ["".join(rng.choices("abcdé\U0001f600 ", k=length)) + "x" for length in (57, 60, 79, 120, 230, 400)]
    for line in list(lines):
        for extra in (-1, 0, 0, 1, 2):
            copy = list(line)
            for place in rng.sample(range(len(line)), len(line) // 20 + extra):
                copy[place] = rng.choice(["", "z", copy[place] + "z"])
            lines.append("".join(copy))
    word = "a line of many words in which just one word was replaced by another, as happens when a text is copied and edited later on"
    lines += [word, word.replace("replaced", "changed")]
    docs = spark.createDataFrame([(i, line, "clash", None) for i, line in enumerate(lines)], SCHEMA)
    found = line_dedup.duplicate_lines(docs).collect()
    assert {(row.doc_id, row.first_doc) for row in found} == set(enumerate(smallest_reachable(lines, near_equal)))
    assert {row.doc_id: row.links for row in found} == {i: sum(near_equal(line, other) for other in lines if other != line) for i, line in enumerate(lines)}
    assert found and {row.first_doc for row in found if row.doc_id >= len(lines) - 2} == {len(lines) - 2}


def test_short_lines_are_linked(spark):
    # Made-up lines: 20 characters with two changed, 49 against 50, and 19, which is too short.
    lines = ["Are, is anwh reenen.", "Are. Is anwh reenen.", "b" * 24 + "c" * 25, "b" * 24 + "d" + "c" * 25, "Nineteen characters", "Nineteen charakters"]
    docs = spark.createDataFrame([(i, line, "clash", None) for i, line in enumerate(lines)], SCHEMA)
    assert {row.doc_id: row.first_doc for row in line_dedup.duplicate_lines(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5}


def test_near_equal_lines(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdé ", k=rng.randint(50, 60))).strip() + "x" for _ in range(12)]
    for _ in range(60):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(1, 3)):
            place = rng.randrange(len(line))
            line[place:place + rng.randint(0, 1)] = rng.choice(["", "a", "\U0001f600"])
        lines.append("".join(line))
    lines = list(dict.fromkeys(lines)) + ["short", "shor"]
    docs = spark.createDataFrame([(i, f"{line}\n\n{line}", "clash", None) for i, line in enumerate(lines)] + [(500, None, None, None), (501, "", None, None)], SCHEMA)
    found = line_dedup.duplicate_lines(docs).collect()
    group = smallest_reachable(lines, near_equal)
    assert len(found) == 2 * len(lines)
    assert {(row.doc_id, row.first_doc) for row in found} == set(enumerate(group))
    assert {row.doc_id: row.links for row in found} == {i: sum(near_equal(line, other) for other in lines if other != line) for i, line in enumerate(lines)}
    assert sum(row.kept for row in found) == len(set(group))
    assert all(row.copies == 2 * group.count(group[row.doc_id]) for row in found)
