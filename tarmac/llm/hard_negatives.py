"""Exact mining of hard negatives with an inverted multi-index.

Vectors are cut into halves, and a small codebook for each half sorts them into
cells: one centre of the first half by one of the second. A row's score is the
sum of two half scores, and no half score in a cell exceeds the one with the
centre plus the half anchor's length times the cell's radius. A heap over both
sorted lists of half bounds gives an anchor's cells from the most promising on.
Once the next cell's bound is below what the anchor still needs, its result is
certified, and the remaining cells are left unread.

Rows are dealt into shards that a task can hold. Every anchor asks every shard,
and Spark merges the few best rows that each of them returns.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.best_rows import BestRows
from tarmac.llm.storage import stored

# Centres of each half. The codebooks are fitted on about this many vectors; every row is indexed.
CENTRES = 8
SAMPLE = 4096
SHARD_ROWS = 50_000
# Anchors that ask a shard together, and rows that are scored with them at a time.
ANCHORS = 256
ROWS = 4096
# Scores of vectors with larger components could exceed 64 bits.
LARGEST = 1 << 20


def codebook(vectors: np.ndarray, centres: int = CENTRES, rounds: int = 10) -> np.ndarray:
    """Centres of the given half vectors, by k-means from evenly spaced ones."""
    if not len(vectors):
        return np.zeros((1, vectors.shape[1]))
    found = vectors[np.linspace(0, len(vectors) - 1, min(centres, len(vectors))).astype(int)].astype(np.float64)
    for _ in range(rounds):
        nearest = _nearest(vectors, found)
        for i in range(len(found)):
            if (nearest == i).any():
                found[i] = vectors[nearest == i].mean(axis=0)
    return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) / 2 - vectors @ centres.T).argmin(axis=1)


class MultiIndex:
    """The rows of a shard, sorted into cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self._cut = vectors.shape[1] // 2
        self._codebooks, self._radii, cell = codebooks, [], np.zeros(len(ids), np.int64)
        for part, centres in zip((vectors[:, :self._cut], vectors[:, self._cut:]), codebooks):
            nearest = _nearest(part, centres)
            radii = np.zeros(len(centres))
            np.maximum.at(radii, nearest, np.linalg.norm(part - centres[nearest], axis=1))
            self._radii.append(radii)
            cell = cell * len(centres) + nearest
        order = np.lexsort((ids, cell))
        self._ids, self._labels, self._vectors = ids[order], labels[order], vectors[order]
        self._starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self._longest = float(np.linalg.norm(vectors, axis=1).max())

    def _cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
        """Cells with rows and their bounds, highest first, from an anchor's bounds for both halves."""
        i_order, j_order = (-first).argsort().tolist(), (-second).argsort().tolist()
        first, second, sizes = first.tolist(), second.tolist(), np.diff(self._starts).tolist()
        heap = [(-first[i_order[0]] - second[j_order[0]], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            cell = i_order[i] * len(second) + j_order[j]
            if sizes[cell]:
                yield -bound, cell
            if j + 1 < len(second):
                heappush(heap, (-first[i_order[i]] - second[j_order[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i_order[i + 1]] - second[j_order[0]], i + 1, 0))

    def search(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
               same_label: bool, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best other rows of the same, or of another label, with scores in each anchor's windows.

        ``low`` and ``high`` hold the windows' ends, a row for each anchor. Returns
        the window (anchor by windows an anchor plus window), score and id of up to
        ``most`` rows of each window.
        """
        windows = low.shape[1]
        reach = np.linalg.norm(anchors, axis=1) * self._longest
        # All sums on the way to a score are whole numbers below this, which the type must hold exactly.
        kind = np.float32 if reach.max() < 1 << 24 else np.float64 if reach.max() < 1 << 53 else np.longdouble
        best = BestRows(most, np.where(low <= high, low, np.inf).ravel().astype(np.promote_types(kind, np.float64)))
        rows, asking_rows = self._vectors.astype(kind, copy=False), anchors.astype(kind)
        halves = [part @ centres.T + np.linalg.norm(part, axis=1)[:, None] * radii for part, centres, radii
                  in zip((anchors[:, :self._cut], anchors[:, self._cut:]), self._codebooks, self._radii)]
        slack = 0.5 + 1e-9 * reach
        paths = [self._cells(*bounds) for bounds in zip(*halves)]
        open_, share = list(range(len(ids))), ROWS // 2
        while open_:
            visits: dict[int, list[int]] = {}
            needed, going_on = best.floor.reshape(-1, windows).min(axis=1), []
            for anchor in open_:
                seen = 0
                for bound, cell in paths[anchor]:
                    if bound + slack[anchor] < needed[anchor]:
                        break
                    visits.setdefault(cell, []).append(anchor)
                    seen += self._starts[cell + 1] - self._starts[cell]
                    if seen >= share:
                        going_on.append(anchor)
                        break
            for cell, asking in visits.items():
                for at in range(self._starts[cell], self._starts[cell + 1], ROWS):
                    part = slice(at, min(at + ROWS, self._starts[cell + 1]))
                    self._score(best, np.array(asking), part, asking_rows, rows, ids, labels, high, same_label)
            best.best()
            open_, share = going_on, share * 4
        return best.best()

    def _score(self, best, asking, part, anchors, rows, ids, labels, high, same_label) -> None:
        scores = anchors[asking] @ rows[part].T
        usable = (labels[asking][:, None] == self._labels[part]) == same_label
        usable &= ids[asking][:, None] != self._ids[part]
        windows = high.shape[1]
        for window in range(windows):
            slots = asking * windows + window
            fits = usable & (scores >= best.floor[slots][:, None]) & (scores <= high[asking, window][:, None])
            anchor, row = np.nonzero(fits)
            best.add(slots[anchor], scores[anchor, row], self._ids[part][row])


def _vectors(column: pa.Array, scale: float) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).reshape(len(column), -1)


def _ask_shards(rows: DataFrame, anchors: DataFrame, shards: int, codebooks: tuple[np.ndarray, np.ndarray], scale: float,
                answer, schema: str) -> DataFrame:
    """Let every anchor ask every shard of rows; ``answer`` turns an index and a batch of anchors into rows."""
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"),
                       "id", "label", "vector", F.lit(None).cast(anchors.schema["asked"].dataType).alias("asked"))
    sent = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asks"),
                          "id", "label", "vector", "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, index = None, [], None
        for batch in batches:
            place = batch.column("shard").to_numpy() * 2 + batch.column("asks").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)] if len(place) else []
            for start, end in pairwise(cuts):
                own, asks = divmod(int(place[start]), 2)
                if own != shard:
                    shard, parts, index = own, [], None
                part = batch.slice(start, end - start)
                if not asks:
                    parts.append(part)
                    continue
                if index is None and parts:
                    held = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                    # Of rows with one id, sorted side by side, the first counts.
                    _, first = np.unique(held.column("id").to_numpy(), return_index=True)
                    index = MultiIndex(held.column("id").to_numpy()[first], held.column("label").to_numpy()[first],
                                       _vectors(held.column("vector"), scale)[first], codebooks)
                    parts = []
                for at in range(0, part.num_rows if index else 0, ANCHORS):
                    yield answer(index, part.slice(at, ANCHORS))

    return (held.unionByName(sent).repartition(shards, "shard").sortWithinPartitions("shard", "asks", "id", "label", "vector")
            .mapInArrow(search, schema))


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, scale: float = 256,
                   low_percent: int = 30, high_percent: int = 90, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    Components are multiplied by ``scale`` and rounded down, so scores are exact
    inner products. ``anchor`` is a condition on ``rows`` that names the anchors. An
    anchor's positives are the ``positives`` best other rows of its label. For each
    of them, the ``negatives`` best rows of other labels between ``low_percent`` and
    ``high_percent`` of its score are returned, equal scores by ascending id:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive with a negative score has none.

    Rows take no part if the id, label, vector or a component is null, a
    component is not finite or is ``LARGEST`` or more, or the vector's length isn't
    that of most rows. Of rows with one id, the first by label and vector
    counts. An empty table gives no rows.
    """
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.col(vector_col).alias("vector"), anchor.alias("anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: F.abs(x) < LARGEST))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    size, count = sizes or (2, 0)
    usable = usable.where(F.size("vector") == size)
    shards = 1 + count // SHARD_ROWS
    drawn = usable.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count // SAMPLE))) == 0).select("vector").limit(2 * SAMPLE).collect()
    sample = np.floor(scale * np.array([row.vector for row in drawn], dtype=np.float64).reshape(len(drawn), size))
    codebooks = codebook(sample[:, :size // 2]), codebook(sample[:, size // 2:])
    anchors = stored(usable.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("id", "row.label", "row.vector"), "anchors")
    unasked = anchors.withColumn("asked", F.lit(None).cast("array<struct<id:bigint,score:bigint>>"))

    def nearest(index: MultiIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, everything = batch.column("id").to_numpy(), np.full((batch.num_rows, 1), np.inf)
        asking, score, found = index.search(ids, batch.column("label").to_numpy(), _vectors(batch.column("vector"), scale),
                                            -everything, everything, True, positives)
        return pa.RecordBatch.from_arrays([pa.array(ids[asking]), pa.array(found), pa.array(score.astype(np.int64))],
                                          names=["anchor", "id", "score"])

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    asked = (_ask_shards(usable, unasked, shards, codebooks, scale, nearest, "anchor long, id long, score long")
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
             .groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("asked")))
    asked = stored(anchors.join(asked, F.col("id") == F.col("anchor")).drop("anchor"), "anchor-positives")

    def near(index: MultiIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, lists = batch.column("id").to_numpy(), batch.column("asked").to_pylist()
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        for i, positive_rows in enumerate(lists):
            for j, positive in enumerate(positive_rows):
                low[i, j] = -(-low_percent * positive["score"] // 100)
                high[i, j] = high_percent * positive["score"] // 100
        window, score, found = index.search(ids, batch.column("label").to_numpy(), _vectors(batch.column("vector"), scale),
                                            low, high, False, negatives)
        chosen = [lists[i][j] for i, j in zip(*divmod(window, positives))]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[window // positives]), pa.array([p["id"] for p in chosen], pa.int64()), pa.array(found),
             pa.array([p["score"] for p in chosen], pa.int64()), pa.array(score.astype(np.int64))],
            names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (_ask_shards(usable, asked, shards, codebooks, scale, near,
                        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
