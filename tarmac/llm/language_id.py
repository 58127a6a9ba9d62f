"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three neighbouring letters are
bound into one vector: each letter's vector is permuted by its position, then
all are multiplied. The sum over a text's letter triples is its profile, the
sum over a language's texts is the language's prototype, and a text is given
the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNDETERMINED = "und"

# Characters taken together; bounds memory but for single texts beyond it.
_CHARS = 500_000
# Entries of a table of texts by triples for each triple that occurs, and triples summed together without one.
_SHARED = 16
_SUMMED = 8192


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


@lru_cache(maxsize=100_000)
def _letter_vector(code: int) -> np.ndarray:
    """The vector of a letter; code 0 stands for the edge of a word."""
    return np.random.Generator(np.random.Philox(key=code)).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter triples of lower-cased texts.

    Gives the distinct triples as rows of three code points, and for every
    occurrence the text it is in and the row of its triple. The middle one is
    always a letter, so each text with a letter has a triple.
    """
    parts = [np.frombuffer(f"\n{text.lower()}\n".encode("utf-32-le", "surrogatepass"), "<u4") for text in texts]
    codes = np.concatenate(parts)
    owner = np.repeat(np.arange(len(texts)), [len(part) for part in parts])
    codes = np.where(_is_letter()[codes], codes, 0)
    seen = np.zeros(0x110000, dtype=bool)
    seen[codes] = True
    seen[0] = True
    letters = np.flatnonzero(seen)
    place = np.zeros(0x110000, dtype=np.int64)
    place[letters] = np.arange(len(letters))
    small = place[codes]
    middle = np.flatnonzero(small[1:-1]) + 1
    n = len(letters)
    joined = (small[middle - 1] * n + small[middle]) * n + small[middle + 1]
    if n ** 3 <= 1 << 22:
        used = np.flatnonzero(np.bincount(joined, minlength=1))
        row = np.zeros(n ** 3, dtype=np.int64)
        row[used] = np.arange(len(used))
        row = row[joined]
    else:
        used, row = np.unique(joined, return_inverse=True)
    return np.stack([letters[used // n // n], letters[used // n % n], letters[used % n]], axis=1), owner[middle], row


def bound(found: np.ndarray) -> np.ndarray:
    """The vectors of letter triples."""
    letters, places = np.unique(found, return_inverse=True)
    vectors = np.stack([_letter_vector(int(code)) for code in letters]) if len(letters) else np.zeros((0, DIMENSIONS), np.int8)
    first, second, third = places.reshape(found.shape).T
    return (np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]).astype(np.float32)


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``_CHARS`` characters together."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= _CHARS:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)


def profiles(texts: list[str]) -> Iterator[np.ndarray]:
    """Profile vectors of texts, a group of neighbours at a time; zero for a text without letters."""
    for start, end in _groups(texts):
        found, owner, row = triples(texts[start:end])
        if (end - start) * len(found) <= _SHARED * len(row):
            counts = np.bincount(owner * len(found) + row, minlength=(end - start) * len(found))
            yield counts.reshape(end - start, len(found)).astype(np.float32) @ bound(found)
            continue
        # Short texts share few triples: a table of texts by triples would be vast and nearly empty.
        sums = np.zeros((end - start, DIMENSIONS), np.float32)
        for at in range(0, len(row), _SUMMED):
            own = owner[at:at + _SUMMED]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            sums[own[first]] += np.add.reduceat(bound(found[row[at:at + _SUMMED]]), first, axis=0)
        yield sums


def learn_prototypes(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """The prototype of every language, from all rows of ``labelled`` with a language and a text.

    Tasks count letter triples, Spark sums the counts, and only one vector a
    language and task reaches the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            texts = batch.column(1).to_pylist()
            for start, end in _groups(texts):
                found, owner, row = triples(texts[start:end])
                for lang in set(langs[start:end]):
                    counts = np.bincount(row[langs[start:end][owner] == lang], minlength=len(found))
                    kept = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(kept), pa.string()), *(pa.array(found[kept, i], pa.int64()) for i in range(3)),
                         pa.array(counts[kept], pa.int64())], names=["lang", "a", "b", "c", "n"])

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            found = np.stack([batch.column(i).to_numpy() for i in (1, 2, 3)], axis=1)
            weighted = bound(found) * batch.column(4).to_numpy()[:, None]
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + weighted[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         names=["lang", "vector"])

    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = (usable.select(F.col(lang_col).cast("string"), F.col(text_col))
              .mapInArrow(count, "lang string, a long, b long, c long, n long")
              .groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("n")))
    found: dict[str, np.ndarray] = {}
    for lang, vector in counts.mapInArrow(bundle, "lang string, vector array<double>").collect():
        found[lang] = found.get(lang, 0) + np.array(vector)
    return dict(sorted(found.items()))


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang``, the nearest prototype's language, and ``score``, its cosine (0 if negative).

    Null texts, texts without a letter, and all texts where no prototype was
    learned are ``und`` with score 0. Equal cosines go to the first language
    by name.
    """
    names = np.array([*prototypes, UNDETERMINED], dtype=object)
    known = np.stack(list(prototypes.values())) if prototypes else np.zeros((0, DIMENSIONS))
    known = (known / np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def nearest(texts: pd.Series) -> pd.DataFrame:
        best, scores = [], []
        for found in profiles(["" if text is None else text for text in texts]):
            length = np.linalg.norm(found, axis=1)
            cosines = found @ known.T / np.maximum(length, 1e-9)[:, None]
            none = (length == 0) | (not len(known))
            place = np.where(none, len(known), cosines.argmax(axis=1) if len(known) else 0)
            best.append(names[place])
            scores.append(np.where(none, 0.0, np.clip(cosines.max(axis=1, initial=-1.0), 0, 1)))
        return pd.DataFrame({"lang": np.concatenate(best) if best else [], "score": np.concatenate(scores) if scores else []})

    return F.pandas_udf(nearest, "lang string, score double")(text)
