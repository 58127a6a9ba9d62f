"""Quality rules applied as a short-circuit cascade.

Each rule may reject a text. A text that one rule rejects is not shown to the
next, so cheap rules that reject much should come first. A sample tells what
each rule costs and how much it rejects; the rules are ordered by rejections
per second. The order changes the work, never the verdict.
"""

from __future__ import annotations

import re
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NO_SYMBOL = re.compile(r"[^#*$%&|<>]+")
_LETTERS = re.compile(r"[^\W\d_]+")
WINDOW = 5
SAMPLE = 400


@dataclass(frozen=True)
class Text:
    """A text with what was counted in it."""

    text: str
    words: list[str]
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


# Limits are wide: prose of any language and length passes them all.
RULES = (
    Rule("long_words", lambda t: t.word_chars > 25 * len(t.words)),
    Rule("symbols", lambda t: t.n_symbols > 0.25 * len(t.words)),
    Rule("repeated_lines", lambda t: t.n_dup_lines > 0.5 * (t.text.count("\n") + 1)),
    Rule("few_letters", lambda t: sum(map(len, _LETTERS.findall(t.text))) < 0.5 * t.word_chars),
    Rule("few_different_words", lambda t: len(t.words) >= 50 and len(set(t.words)) < 0.1 * min(len(t.words), 1000)),
    Rule("compressible", lambda t: len(t.text) >= 1000 and len(zlib.compress(t.text.encode("utf-8", "replace"), 1)) < 0.1 * len(t.text)),
)


def repeated_words(words: Sequence[str], width: int = WINDOW) -> int:
    """Words inside runs of ``width`` words that occur twice or more in the text, the first one included."""
    if len(words) <= width:
        return 0
    numbers: dict[str, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    runs, kinds = codes, len(numbers)
    for step in range(1, width):
        if kinds * len(numbers) >= 1 << 62:
            runs = np.unique(runs, return_inverse=True)[1]
            kinds = len(runs)
        runs = runs[:len(words) - step] * len(numbers) + codes[step:]
        kinds *= len(numbers)
    _, run, counts = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(counts[run] > 1)
    edges[:len(runs)][found] += 1
    edges[found + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> Text:
    """Count words, symbols and repetition in a whole text; null is a text without words."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return Text(text, words, sum(map(len, words)), len(_NO_SYMBOL.sub("", text)), len(lines) - len(set(lines)), repeated_words(words))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE,
                id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """The rules by rejections per second, most first, on ``sample`` documents drawn by a hash of their ids."""
    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost, rejected = np.zeros(len(rules)), np.zeros(len(rules))
        for batch in batches:
            for text in batch.column(0):
                measured = measure(text.as_py())
                for i, rule in enumerate(rules):
                    begin = time.perf_counter()
                    rejected[i] += rule.rejects(measured)
                    cost[i] += time.perf_counter() - begin
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(cost), pa.array(rejected)],
                                         names=["rule", "cost", "rejected"])

    ids = docs.select(F.xxhash64(id_col).alias("draw")).orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    if ids is None:
        return list(rules)
    drawn = docs.where(F.xxhash64(id_col) <= ids).select(F.col(text_col).cast("string").alias("text"))
    gain = np.zeros((2, len(rules)))
    for rule, cost, rejected in drawn.limit(sample).mapInArrow(trial, "rule int, cost double, rejected double").collect():
        gain[:, rule] += rejected, cost
    # Half a rejection for each, so that rules which reject nothing are ordered by their cost.
    return [rules[i] for i in np.argsort(-(gain[0] + 0.5) / (gain[1] + 1e-9), kind="stable")]


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 10, max_repeated: float = 0.2,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeated`` of them in repeated runs; only the others go through
    the cascade. ``rejected_by`` names the rule that ended it, which depends on
    the order; ``kept`` does not. A null text has no words and fails. Other
    columns are not read, and repeated rows are judged alike.
    """
    ordered = order_rules(docs, rules, id_col=id_col, text_col=text_col)

    def cascade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                t = measure(text.as_py())
                n = len(t.words)
                failed = n < min_words or t.n_repeat_words > max_repeated * n
                rule = None if failed else next((rule.name for rule in ordered if rule.rejects(t)), None)
                rows.append((n, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, not failed and rule is None, rule))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["doc", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInArrow(cascade, f"doc {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                 "n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")
            .withColumnRenamed("doc", id_col))
