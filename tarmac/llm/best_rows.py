"""The best rows of many questions at once, kept in numpy arrays of bounded size."""

from __future__ import annotations

import numpy as np

# Candidates that are gathered before the best ones are picked out again.
_GATHERED = 1 << 20


class BestRows:
    """For each question the ``most`` rows with the highest scores, equal scores by ascending id.

    ``floor`` holds the score that a row must reach to matter. It starts at
    the least score that each question accepts and rises once a question has
    enough rows.
    """

    def __init__(self, most: int, floor: np.ndarray):
        self.floor = floor
        self._most = most
        self._rows = [(np.zeros(0, np.int64), np.zeros(0, floor.dtype), np.zeros(0, np.int64))]
        self._gathered = 0

    def add(self, question: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        self._rows.append((question, score, row_id))
        self._gathered += len(question)
        if self._gathered >= _GATHERED:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Question, score and id of the best rows so far, by question and from the best on."""
        question, score, row_id = (np.concatenate(part) for part in zip(*self._rows))
        order = np.lexsort((row_id, -score, question))
        question, score, row_id = question[order], score[order], row_id[order]
        place = np.arange(len(question)) - np.searchsorted(question, question)
        full = place == self._most - 1
        self.floor[question[full]] = score[full]
        kept = place < self._most
        self._rows, self._gathered = [(question[kept], score[kept], row_id[kept])], 0
        return self._rows[0]
