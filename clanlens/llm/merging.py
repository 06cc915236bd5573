"""Apply BPE merges to pre-tokenized pieces, lowest rank first and leftmost on ties."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from clanlens.llm.arrays import lengths_to_offsets

ID_BYTES = 4

_SHORT_PIECE_BYTES = 48
_CACHE_BYTES = 64 * 1024 * 1024
_CACHE_ENTRY_BYTES = 160
_NO_MERGE = np.iinfo(np.int64).max


class PieceEncoder:
    """Encodes pieces as packed token ids, with a per-worker cache of recently seen pieces."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (_NO_MERGE, _NO_MERGE)]
        ).T.copy()
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: Sequence[list[str]]) -> list[bytes]:
        """Return the packed token ids of each text, given as a list of pieces."""
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        self._learn(set().union(*texts).difference(self._cache))
        return [b"".join(map(self._cache.__getitem__, pieces)) for pieces in texts]

    def _learn(self, pieces: set[str]) -> None:
        short_pieces = {}
        for piece in pieces:
            data = piece.encode()
            self._cached_bytes += _CACHE_ENTRY_BYTES + ID_BYTES * len(data)
            if len(data) > _SHORT_PIECE_BYTES or data in self._ranks:
                self._cache[piece] = np.array(
                    merge_pairs(data, self._ranks), "<u4"
                ).tobytes()
            else:
                short_pieces[piece] = data
        if short_pieces:
            self._cache.update(
                zip(short_pieces, self._merge_together(list(short_pieces.values())))
            )

    def _merge_together(self, pieces: list[bytes]) -> np.ndarray:
        """Return each piece's packed ids, vectorizing merges across pieces of equal token count."""
        sizes = np.fromiter(map(len, pieces), np.int64)
        offsets = lengths_to_offsets(sizes)
        tokens = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        packed = np.empty(len(pieces), object)
        active = sizes[:0]
        ids = np.empty((0, sizes.max()), np.int64)
        for width in range(sizes.max(), 0, -1):
            newly_active = np.flatnonzero(sizes == width)
            columns = np.arange(width)
            active = np.concatenate([active, newly_active])
            ids = np.concatenate([ids, tokens[offsets[newly_active, None] + columns]])

            merged_ids = self._merged_with_next(ids)
            merge_pos = merged_ids.argmin(axis=1, keepdims=True)
            done = merged_ids.min(axis=1) == _NO_MERGE
            packed[active[done]] = (
                ids[done].astype("<u4").view(f"V{ID_BYTES * width}").ravel()
            )

            suffix_ids = np.where(
                columns == merge_pos, merged_ids, np.roll(ids, -1, axis=1)
            )
            active = active[~done]
            ids = np.where(columns < merge_pos, ids, suffix_ids)[~done, :-1]
        return packed

    def _merged_with_next(self, ids: np.ndarray) -> np.ndarray:
        pairs = ids[:, :-1] << 32 | ids[:, 1:]
        indices = np.searchsorted(self._pairs, pairs)
        merged_ids = np.full(ids.shape, _NO_MERGE)
        merged_ids[:, :-1] = np.where(
            self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE
        )
        return merged_ids


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return a piece's token ids. A heap of adjacent pairs keeps this O(n log n) on large pieces."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Doubly linked list of token boundaries. A boundary removed by a merge has no successor.
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    pairs = [
        (get_rank(piece[pos : pos + 2]), pos, pos + 1, pos + 2)
        for pos in range(size - 1)
    ]
    heap = [pair for pair in pairs if pair[0] is not None]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_pos[start], start, end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, next_pos[end]))
    return [ranks[piece[pos : next_pos[pos]]] for pos in range(size) if next_pos[pos]]
