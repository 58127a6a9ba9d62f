"""Ranked search against scores of every document and query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tarmac.llm import queries, ranked_search
from tarmac.sources.tables import read_named

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {code: code + 32 for code in range(65, 91)}


def expected(docs, items, most=20):
    counts = [(doc, Counter(_TERM.findall((text or "").translate(_LOWER)))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    having = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in items:
        query, scored = _TERM.findall((text or "").translate(_LOWER)), []
        for doc, c in counts:
            score = 0
            for term in query:
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[term] + 1)))
                    length = 100 - 25 + (25 * sum(c.values()) * n_docs) // n_terms
                    score += weight * ((1_000_000_000 * c[term]) // (1000 * c[term] + 12 * length))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


def test_ranks_are_those_of_all_documents(spark, monkeypatch):
    """Made-up words; ties, repeated rows, clashing columns, and texts that are null, empty or very long."""
    rng = random.Random(3)
    words = ["Ab", "aB", "über", "x1", "7", "文字", "don't", "Ü", "é"] + [f"w{i}" for i in range(40)]
    docs = [(i, rng.choice([" ", "--", "\n", "\u007f"]).join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(30)] + [docs[5]] * 3 + [(300, None), (301, ""), (302, "?!"), (None, docs[8][1])]
    docs.append((303, "w1 w2 Ab " * 100_000))
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(40)]
    items += [(40, None), (41, "--"), (42, "unseen"), (43, items[0][1]), (None, "w1 w1 w1 w2")]
    monkeypatch.setattr(ranked_search, "QUERIES", 30)  # two blocks
    monkeypatch.setattr(ranked_search, "HELD_SCORES", 5000)
    table = spark.createDataFrame([(*row, 1.0, "q") for row in docs], "doc_id long, text string, score double, query string").repartition(4)
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    def order(row):
        return row[0] is None, row[0] or 0, row[1]

    assert sorted((tuple(row) for row in found), key=order) == sorted(expected_in_blocks(docs, items), key=order)


def expected_in_blocks(docs, items):
    named = [(i, text) for i, (_, text) in enumerate(items)]
    return [(items[i][0], *rest) for i, *rest in expected(docs, named)]


def test_shared_sums_add_up_to_the_queries():
    rng = random.Random(0)
    queries_ = [[b"%d" % min(rng.randint(0, 30), rng.randint(0, 30)) for _ in range(rng.randint(0, 40))] for _ in range(60)]
    plan = ranked_search.share(queries_)
    assert plan.sets
    held = [Counter([term]) for term in plan.vocabulary]
    for a, b in plan.sets:
        held.append(held[a] + held[b])
    assert [sum((held[part] for part in parts), Counter()) for parts in plan.queries] == [Counter(query) for query in queries_]
    # The point of sharing: fewer additions than query by query.
    assert len(plan.sets) + sum(map(len, plan.queries)) < 0.7 * sum(map(len, queries_))


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find(spark, docs, items):
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0


def test_registered_job(spark, sf0001):
    docs = [tuple(row) for row in read_named(spark, sf0001, "documents").select("doc_id", "text").collect()]
    items = [tuple(row) for row in read_named(spark, sf0001, "benchmark").select("item_id", "text").collect()]
    assert sorted(tuple(row) for row in queries.benchmark_matches(spark, sf0001).collect()) == expected(docs, items)
