"""The best answers of several searches that see their candidates block by block."""

from __future__ import annotations

import numpy as np


class Best:
    """The highest scores of several searches, ties to smaller ids."""

    def __init__(self, searches: int, most: int):
        self.most = most
        self.limit = np.full(searches, -np.inf)
        self.search = self.score = self.id = np.zeros(0, np.int64)

    def add(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        search, score, ids = (np.concatenate(p) for p in ((self.search, search), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, search))
        search, score, ids = search[order], score[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < self.most
        self.limit[search[place == self.most - 1]] = score[place == self.most - 1]
        self.search, self.score, self.id = search[kept], score[kept], ids[kept]
