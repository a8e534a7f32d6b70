"""Weighted MinHash signatures by throwing darts.

A text is a weighted set: its shingles, weighted by how often they occur. Two
signatures agree in a coordinate with a probability equal to the weighted
Jaccard similarity of the texts.

Instead of hashing every shingle for every coordinate, darts are thrown at the
plane of (weight, rank). Every shingle owns a strip of the plane as wide as its
weight, and the darts that land in it follow from its hash alone, so two texts
that share a strip share its darts. A coordinate keeps the dart of lowest rank.
Ranks are covered band by band, each band twice as deep as the last, until
every coordinate has a dart: a text with W shingles costs about W + k log k
steps for k coordinates, not W k.
"""

from __future__ import annotations

import numpy as np

from trafficlens.llm.tokens import Remembered

# Darts for all coordinates together that a unit of weight expects in the first band of ranks.
_FIRST_BAND = 1 / 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring word hashes."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(total)]
    return mix(total)


def shingle_hashes(texts: list[bytes | str | None], word_hash: Remembered, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of ``n`` words; a shorter text that has words is one shingle."""
    owners, hashes = [], []
    for i, text in enumerate(texts):
        words = word_hash.all((text or "").split(), np.uint64)
        if len(words):
            hashes.append(rolling_hashes(words, min(n, len(words))))
            owners.append(np.full(len(hashes[-1]), i))
    if not hashes:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(hashes)


def _dart_counts(u: np.ndarray, mean: float) -> np.ndarray:
    """Poisson numbers with this mean for uniform ``u``, by inverting the distribution."""
    top = int(mean + 12 * np.sqrt(mean) + 12)
    steps = np.cumsum(np.concatenate([[0.0], np.log(np.arange(1, top + 1))]))
    return np.searchsorted(np.cumsum(np.exp(np.arange(top + 1) * np.log(mean) - mean - steps)), u)


def elements(owner: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weighted sets as plain ones: text number and a hash for every unit of a shingle's weight."""
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    # The n-th occurrence of a shingle is the n-th unit of its weight.
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    heads = np.flatnonzero(new)
    nth = np.arange(len(owner)) - np.repeat(heads, np.diff(heads, append=len(owner)))
    return owner, mix(shingle + nth.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))


def signatures(owner: np.ndarray, shingle: np.ndarray, n_texts: int, k: int) -> np.ndarray:
    """A row of ``k`` 64-bit values per text; texts without shingles have zeros."""
    owner, cell = elements(owner, shingle)
    kept = np.zeros((n_texts, k), np.uint64)
    filled = np.zeros((n_texts, k), bool)
    filled[np.setdiff1d(np.arange(n_texts), owner)] = True
    band, mean = 0, _FIRST_BAND
    while len(owner):
        seed = mix(cell + np.uint64((2 * band + 1) * 0xA0761D6478BD642F % (1 << 64)))
        darts = _dart_counts((seed >> np.uint64(11)) * 2.0**-53, mean)
        hit = np.repeat(np.arange(len(owner)), darts)
        nth = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(seed[hit] ^ mix(nth.astype(np.uint64) + np.uint64(1)))
        text, coordinate = owner[hit], (dart % np.uint64(k)).astype(np.int64)
        free = ~filled[text, coordinate]
        text, coordinate, dart = text[free], coordinate[free], dart[free]
        # Within a band, a dart's rank is an even scramble of its own value.
        place, rank = text * k + coordinate, mix(dart)
        first = np.lexsort((rank, place))
        first = first[np.flatnonzero(np.diff(place[first], prepend=-1))]
        kept[text[first], coordinate[first]] = dart[first]
        filled[text[first], coordinate[first]] = True
        open_texts = ~filled.all(1)
        going = open_texts[owner]
        owner, cell = owner[going], cell[going]
        # Bands [0, d), [d, 2d), [2d, 4d), ...: each as deep as all before it.
        band, mean = band + 1, mean if band == 0 else 2 * mean
    return kept


def band_keys(rows: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key per band of ``size`` neighbouring coordinates, different for every band."""
    bands = rows[:, : rows.shape[1] // size * size].reshape(len(rows), -1, size)
    total = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(size):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return total
