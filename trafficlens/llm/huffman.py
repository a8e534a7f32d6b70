"""Canonical length-limited Huffman codes over token ids, coded and decoded a block at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Window reads take 32 bits from a byte boundary, so a code and its bit offset in the byte must fit them.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code length of each symbol, none above ``limit`` (package-merge). Symbols with count 0 get 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if limit > MAX_CODE_BITS or len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit codes of {limit} bits, or these exceed {MAX_CODE_BITS}")
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.float64)
    is_coin, level = [np.ones(len(coins), bool)], coins
    for _ in range(limit - 1):
        even = len(level) // 2 * 2
        packages = level[0:even:2] + level[1:even:2]
        merged = np.concatenate([coins, packages])
        ranked = np.argsort(merged, kind="stable")
        is_coin.append(ranked < len(coins))
        level = merged[ranked]
    take, depth = 2 * len(coins) - 2, np.zeros(len(coins), np.uint8)
    for coin in reversed(is_coin):
        singles = int(coin[:take].sum())
        depth[:singles] += 1
        take = 2 * (take - singles)
    lengths[order] = depth
    return lengths


@dataclass(frozen=True)
class Block:
    """Ids of consecutive documents as one bit string that can be decoded by itself."""

    payload: bytes
    checkpoints: np.ndarray  # bit offset of every stretch of at most `stride` ids; each document starts one
    sizes: np.ndarray  # ids in each stretch


class Codec:
    """Codes follow from the lengths alone: shorter first, then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        self.bits = int(self.lengths.max(initial=1))
        room = np.int64(1) << (self.bits - self.lengths[order])  # table entries each code covers
        first = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (first >> (self.bits - self.lengths[order])).astype(np.uint64)
        self.symbol_at = np.zeros(1 << self.bits, np.uint32)
        self.length_at = np.ones(1 << self.bits, np.int64)
        covered = int(room.sum())
        self.symbol_at[:covered] = np.repeat(order, room)
        self.length_at[:covered] = np.repeat(self.lengths[order], room)

    def encode(self, ids: np.ndarray, doc_sizes: np.ndarray, stride: int) -> Block:
        lengths = self.lengths[ids]
        starts = np.cumsum(lengths) - lengths
        total = int(lengths.sum())
        shift = (64 - lengths - (starts & 31)).astype(np.uint64)
        placed = self.codes[ids] << shift
        word = starts >> 5
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros((total >> 5) + 2, np.uint64)
        if len(ids):
            words[word[heads]] += np.add.reduceat(placed >> np.uint64(32), heads)
            words[word[heads] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), heads)
        payload = words.astype(">u4").tobytes()[: (total + 7) // 8]
        pieces = -(-doc_sizes // stride)
        within = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sizes = np.minimum(stride, np.repeat(doc_sizes, pieces) - within * stride)
        firsts = np.repeat(np.cumsum(doc_sizes) - doc_sizes, pieces) + within * stride
        return Block(payload, starts[firsts], sizes)

    def decode(self, block: Block) -> np.ndarray:
        """Decode all stretches side by side, one table look-up per id."""
        if not len(block.sizes):
            return np.zeros(0, np.uint32)
        raw = np.frombuffer(block.payload + bytes(8), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        # Longest stretches first, so that those still running form a prefix.
        order = np.argsort(-block.sizes, kind="stable")
        at, sizes = block.checkpoints[order].astype(np.int64), block.sizes[order]
        target = (np.cumsum(block.sizes) - block.sizes)[order]
        out = np.empty(int(block.sizes.sum()), np.uint32)
        running = np.searchsorted(-sizes, -np.arange(int(sizes[0])), side="left")
        mask, spare = (1 << self.bits) - 1, 32 - self.bits
        for step, n in enumerate(running.tolist()):
            here = at[:n]
            key = window[here >> 3] >> (spare - (here & 7)).astype(np.uint32) & np.uint32(mask)
            out[target[:n] + step] = self.symbol_at[key]
            here += self.length_at[key]
        return out
