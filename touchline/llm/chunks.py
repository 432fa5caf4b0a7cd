"""Token ids of texts by looking up the ids of short chunks, each encoded once."""

import itertools
from collections.abc import Callable

import numpy as np

from touchline.llm.text import word_hashes

_MOST_CHUNKS = 700_000


class ChunkIds:
    """Encodes texts whose encoding is that of their chunks, one after the other.

    `cuts` says of each byte whether a chunk may start there; every text starts one.
    `encode` turns distinct chunks into lists of ids. Known chunks are kept by hash.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[str]], list[list[int]]]):
        self.cuts, self.encode = cuts, encode
        self.forget()

    def forget(self) -> None:
        self.known, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        new = self.encode(chunks)
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(new), np.uint32, lengths.sum())])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and their offsets by text."""
        if len(self.known) > _MOST_CHUNKS:
            self.forget()
        cuts = self.cuts(data)
        cuts[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        distinct, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            raw, at = data.tobytes(), first[new]
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        place = np.searchsorted(self.known, distinct)
        lengths = self.lengths[place][which]
        behind = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[place][which] - behind + lengths, lengths) + np.arange(behind[-1])]
        return ids, np.concatenate([[0], behind])[np.searchsorted(starts, offsets)]
