"""Canonical, length-limited Huffman codes for token ids, in whole arrays.

A stream of ids has a checkpoint, the bit offset of an id, every
``CHECKPOINT_IDS`` ids. Decoding starts at all checkpoints of many streams at
once and reads one id from each per step, looking codes up in one table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHECKPOINT_IDS = 512
# Ids that are encoded or decoded together; bounds the memory of long streams.
_IDS_AT_ONCE = 1 << 20


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code length of each symbol that gives the shortest text of all codes no
    longer than ``limit`` bits, by package-merge. Counts must be positive."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of more than {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.float64)[order]
    merged, is_leaf = leaves, []
    for _ in range(limit - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        is_leaf.append(rank < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(is_leaf):
        from_leaves = int(level[:taken].sum())
        lengths[:from_leaves] += 1
        taken = 2 * (taken - from_leaves)
    lengths[:taken] += 1
    result = np.empty(n, np.int64)
    result[order] = lengths
    return result


class Codebook:
    """Codes of a set of ids, which follow from their lengths alone."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids, np.int64)[order], np.asarray(lengths, np.int64)[order]
        self.limit = int(lengths.max(initial=1))
        # Each code is the one before plus one, both seen at full length.
        spans = 1 << (self.limit - lengths)
        firsts = np.cumsum(spans) - spans
        size = int(ids.max(initial=0)) + 1
        self._lengths, self._codes = np.zeros(size, np.int64), np.zeros(size, np.uint64)
        self._lengths[ids] = lengths
        self._codes[ids] = firsts >> (self.limit - lengths)
        self._table_ids = np.repeat(ids.astype(np.uint32), spans)
        self._table_lengths = np.repeat(lengths.astype(np.uint8), spans)

    def _encode_part(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        cell = at >> 5
        # A code lies in at most two neighbouring cells of 32 bits. Codes don't
        # overlap, so adding them up sets their bits.
        bits = self._codes[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
        cells = np.bincount(cell, (bits >> np.uint64(32)).astype(np.float64), minlength=int(ends[-1] >> 5) + 2)
        cells += np.bincount(cell + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=len(cells))[:len(cells)]
        return cells.astype(np.uint32).astype(">u4").tobytes()[:(int(ends[-1]) + 7) >> 3], at[::CHECKPOINT_IDS]

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of a stream and its checkpoints. Long streams are encoded
        in parts that each start at a whole byte."""
        payload, checkpoints, size = [], [], 0
        for start in range(0, len(ids), _IDS_AT_ONCE):
            part, marks = self._encode_part(ids[start:start + _IDS_AT_ONCE])
            payload.append(part)
            checkpoints.append(marks + 8 * size)
            size += len(part)
        return b"".join(payload), np.concatenate(checkpoints) if checkpoints else np.empty(0, np.int64)

    def decode(self, streams: Sequence[tuple[bytes, np.ndarray, int]]) -> Iterator[np.ndarray]:
        """Ids of each stream of (bits, checkpoints, number of ids)."""
        held, size = [], 0
        for stream in streams:
            held.append(stream)
            size += stream[2]
            if size >= _IDS_AT_ONCE:
                yield from self._decode_together(held)
                held, size = [], 0
        yield from self._decode_together(held)

    def _decode_together(self, streams: Sequence[tuple[bytes, np.ndarray, int]]) -> Iterator[np.ndarray]:
        if not streams:
            return
        raw = np.frombuffer(b"".join(s[0] for s in streams) + bytes(4), np.uint8).astype(np.uint32)
        # The 32 bits from every byte on.
        ahead = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        starts = np.cumsum([0, *(len(s[0]) for s in streams)])[:-1]
        at = np.concatenate([np.asarray(s[1], np.int64) + 8 * b for s, b in zip(streams, starts)])
        firsts = np.cumsum([0, *(s[2] for s in streams)])
        to = np.concatenate([np.arange(f, f + s[2], CHECKPOINT_IDS) for s, f in zip(streams, firsts)])
        left = np.concatenate([np.minimum(CHECKPOINT_IDS, s[2] - np.arange(0, s[2], CHECKPOINT_IDS)) for s in streams])
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        ids = np.empty(firsts[-1], np.uint32)
        for step in range(int(left.max(initial=0))):
            n = np.searchsorted(-left, -step)  # lanes with more than ``step`` ids
            here = at[:n]
            code = ahead[here >> 3] << (here & 7).astype(np.uint32) >> np.uint32(32 - self.limit)
            ids[to[:n] + step] = self._table_ids[code]
            here += self._table_lengths[code]
        for first, last in zip(firsts[:-1], firsts[1:]):
            yield ids[first:last]
