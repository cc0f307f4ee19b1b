"""DartMinHash sketches of texts as weighted sets of word shingles.

A text is the set of its five-word shingles, each weighing as often as it
occurs. Darts are thrown at the plane of (shingle weight, rank) from a random
stream that depends on the shingle alone, so equal parts of two texts receive
equal darts. Each dart also names one of K coordinates, and the earliest dart
of a coordinate, among those inside the text's weighted regions, is its value.
Two texts agree in a coordinate with the probability of their weighted Jaccard
similarity. Only about K log K darts are drawn per text, however long it is,
because the rank at which throwing stops falls with the text's total weight;
a text with an empty coordinate is thrown at again up to twice that rank.

Words are separated by white space up to U+0020 and compared in lower case. A
text of one to four words is one shingle; a text without words has no sketch.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BANDS = 20
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    base, inverse = int(_BASE), pow(int(_BASE), -1, 2**64)

    def powers(of: int) -> np.ndarray:
        factors = np.full(size, of, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return powers(base), powers(inverse)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, and the row that it is from."""
    end, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
    lines = pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.large_string())), end, nothing)
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    visible = np.concatenate([[False], data > 32, [False]])
    edges = np.flatnonzero(visible[1:] != visible[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(len(data), 1 << 20).bit_length()
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingle_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each occurrence of each shingle, and its row, in order of rows.

    The n-th occurrence of a shingle has the same hash in every text, so the Jaccard
    similarity of two texts' cells is the weighted Jaccard similarity of their shingles.
    """
    words, rows = word_hashes(texts)
    counts = np.bincount(rows, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    place = np.arange(len(words)) - firsts[rows]
    begins = np.flatnonzero(place <= np.maximum(counts[rows] - SHINGLE_WORDS, 0))
    owners = rows[begins]
    hashes = np.zeros(len(begins), np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for i in range(SHINGLE_WORDS):
        inside = place[begins] + i < counts[owners]
        hashes = mix(hashes * _BASE + np.where(inside, padded[begins + i], np.uint64(i)))
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    runs = np.flatnonzero(new)
    occurrence = np.arange(len(hashes)) - np.repeat(runs, np.diff(np.append(runs, len(hashes))))
    return mix(hashes + occurrence.astype(np.uint64) * _BASE), owners


def sketch(cells: np.ndarray, owners: np.ndarray, rows: int, size: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for every row; 0 throughout for rows without cells."""
    weights = np.bincount(owners, minlength=rows)
    signature = np.zeros((rows, size), np.uint64)
    limit = size * (math.log(size) + 4) / np.maximum(weights, 1)
    pending = weights > 0
    while pending.any():
        chosen = pending[owners]
        live, own, rank = cells[chosen], owners[chosen], np.zeros(int(chosen.sum()))
        darts, ranks, places = [], [], []
        while len(live):
            live = mix(live + _BASE)
            rank = rank - np.log((live >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
            inside = rank < limit[own]
            live, own, rank = live[inside], own[inside], rank[inside]
            darts.append(live)
            ranks.append(rank)
            places.append(own * size + (mix(live ^ _BASE) % np.uint64(size)).astype(np.int64))
        darts, ranks, places = map(np.concatenate, (darts, ranks, places))
        late_first = np.argsort(-ranks, kind="stable")
        found = np.zeros(rows * size, np.uint64)
        found[places[late_first]] = darts[late_first] | np.uint64(1)  # the earliest is written last
        found = found.reshape(rows, size)
        full = pending & (found != 0).all(axis=1)
        signature[full] = found[full]
        pending &= ~full
        limit = limit * 2
    return signature


def band_keys(signature: np.ndarray, rows_per_band: int = BAND_ROWS) -> np.ndarray:
    """One hash for each band of coordinates, different between bands."""
    bands = signature.reshape(len(signature), -1, rows_per_band)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows_per_band):
        keys = mix(keys * _BASE + bands[:, :, i])
    return keys.astype(np.int64)
