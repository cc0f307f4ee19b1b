"""Benchmark decontamination by spaced seeds.

A spaced seed is a fixed mask over a few neighbouring tokens: the tokens at its
ones are hashed, those at its zeros are ignored. Benchmark and training text
that agree except for substituted words still share seed hashes: the masks
below together hit every overlap that counts as a leak, wherever its
substitutions are. Equal hashes join a document position with a benchmark position;
around each such hit the two texts are laid side by side and compared token by
token. A document leaks an item if at least 11 tokens agree within a stretch in
which at least four of five do; for items under 13 tokens, four fifths suffice.
Items under 8 tokens are found word for word only, by seeds as long as they are.

The benchmark is a stated set of queries. It is stored in blocks of bounded size in
the shared folder, and every document is compared with each block where the
document is read: no text is shuffled, and a task holds one block at a time.
Tokens are lower-case words; punctuation and spacing are ignored. An item of one
word is held by every document that has the word. Null and empty texts match
nothing. Repeated documents get repeated results; repeated items are all reported.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import dataset
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.common import fresh_names, open_store, stored, whole_text
from tillgrid.plans.workspace import new_run_dir

#: Seed masks: 1 takes a token, 0 ignores it.
MASKS = ("110100111", "11100111", "10111011", "1111011", "111110001", "10011111", "11110101")
MIN_MATCHED = 11
MIN_AGREEMENT = 0.8
#: Shorter items allow no substitution.
MIN_SEEDED_TOKENS = 8
#: Benchmark text held by a task at once, in characters.
BLOCK_CHARS = 8_000_000
#: Training text looked up at once, in characters.
SLICE_CHARS = 4_000_000

MATCHES = "array<struct<item_id:long,matched_tokens:int,overlap:double>>"

_TOKEN = re.compile(r"\w+")
_FACTORS = np.random.default_rng(11).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


def tokens(text: str) -> list[str]:
    """Lower-case words of a text."""
    return _TOKEN.findall(text.lower())


def seed_hashes(ids: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the mask meets known tokens only (ids above 0), and their hashes."""
    taken = [i for i, bit in enumerate(mask) if bit == "1"]
    length = len(ids) - len(mask) + 1
    if length <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    known = ids > 0
    whole = known[taken[0] : taken[0] + length].copy()
    for offset in taken[1:]:
        whole &= known[offset : offset + length]
    positions = np.flatnonzero(whole)
    hashes = np.zeros(len(positions), np.uint64)
    for factor, offset in zip(_FACTORS, taken, strict=False):
        hashes += ids[positions + offset].astype(np.uint64) * factor
    return positions, hashes ^ (hashes >> np.uint64(32))


def most_equal(equal: np.ndarray, agreement: float = MIN_AGREEMENT) -> int:
    """The most equal tokens in any stretch with at least ``agreement`` of its tokens equal."""
    counts = np.concatenate([[0], np.cumsum(equal)])
    # a stretch agrees enough if this sum does not fall from its start to its end
    sums = 100 * counts - round(100 * agreement) * np.arange(len(counts))
    earliest = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    return int((counts - counts[earliest]).max())


class SeedTable:
    """The tokens of a block of benchmark items and the sorted seed hashes of each mask."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.item_ids, self.starts, self.lengths, ids = [], [], [], []
        for item_id, text in items:
            words = tokens(text or "")
            if not words:
                continue
            self.item_ids.append(item_id)
            self.starts.append(len(ids))
            self.lengths.append(len(words))
            ids.extend(self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in words)
            ids.extend([0] * 16)
        self.ids = np.asarray(ids, np.int64)
        self.seeds = []
        for mask in MASKS:
            self._add_seeds(mask, *seed_hashes(self.ids, mask))
        for length in {n for n in self.lengths if n < MIN_SEEDED_TOKENS}:
            positions, hashes = seed_hashes(self.ids, "1" * length)
            whole = np.isin(positions, [start for start, n in zip(self.starts, self.lengths, strict=True) if n == length])
            self._add_seeds("1" * length, positions[whole], hashes[whole])

    def _add_seeds(self, mask: str, positions: np.ndarray, hashes: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self.seeds.append((mask, hashes[order], positions[order]))

    def hits(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Distinct (text, item, place in ``ids`` where the item would begin) that share a seed."""
        found = []
        for mask, hashes, places in self.seeds:
            positions, wanted = seed_hashes(ids, mask)
            low = np.searchsorted(hashes, wanted, "left")
            if not len(hashes) or not len(wanted):
                continue
            hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == wanted)
            if not len(hit):
                continue
            low, positions = low[hit], positions[hit]
            counts = np.searchsorted(hashes, wanted[hit], "right") - low
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            place = places[np.repeat(low, counts) + within]
            item = np.searchsorted(self.starts, place, "right") - 1
            positions = np.repeat(positions, counts)
            begin = positions - (place - np.asarray(self.starts)[item])
            found.append(np.unique(np.stack([np.searchsorted(ends, positions, "right"), item, begin], axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 3), np.int64)

    def matches(self, texts: list[str]) -> list[list[dict]]:
        """For each text, the leaked items with their matching tokens and share of the item."""
        words = [tokens(text) for text in texts]
        ends = np.cumsum([len(w) + 16 for w in words])
        ids = np.zeros(int(ends[-1]), np.int64)
        get = self.vocabulary.get
        for own, end in zip(words, ends, strict=True):
            ids[end - 16 - len(own) : end - 16] = [get(word, 0) for word in own]
        found: list[dict[int, int]] = [{} for _ in texts]
        for row, item, begin in self.hits(ids, ends):
            length, last = self.lengths[item], ends[row] - 16
            low, high = max(begin, last - len(words[row])), min(begin + length, last)
            shift = self.starts[item] - begin
            equal = ids[low:high] == self.ids[low + shift : high + shift]
            matched = most_equal(equal)
            if matched >= (length if length < MIN_SEEDED_TOKENS else min(MIN_MATCHED, MIN_AGREEMENT * length)):
                found[row][item] = max(found[row].get(item, 0), matched)
        return [
            [{"item_id": self.item_ids[i], "matched_tokens": n, "overlap": n / self.lengths[i]} for i, n in sorted(row.items())]
            for row in found
        ]


@dataclass(frozen=True)
class Block:
    """One of the parts in which a benchmark is stored in a shared folder."""

    folder: str
    number: int


def benchmark_blocks(benchmark: DataFrame, chars: int = BLOCK_CHARS) -> list[Block]:
    """Stores the benchmark in blocks of about ``chars`` characters, at least one."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, -(-size // chars))
    folder = new_run_dir(benchmark.sparkSession, "benchmark")
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(count)))
    # rows of a block lie together, so that a reader skips the rest by the files' statistics
    items.repartitionByRange("block").sortWithinPartitions("block").write.parquet(folder)
    return [Block(folder, number) for number in range(count)]


@functools.lru_cache(maxsize=1)
def seed_table(block: Block) -> SeedTable:
    """The seeds of a block, read where they are needed; a worker process keeps the last one."""
    store, root = open_store(block.folder)
    stored_items = dataset.dataset(root, filesystem=store, format="parquet")
    items = stored_items.to_table(columns=["item_id", "text"], filter=dataset.field("block") == block.number)
    return SeedTable(list(zip(items["item_id"].to_pylist(), items["text"].to_pylist(), strict=True)))


def leaks_in(text: Column, block: Block) -> Column:
    """The leaked items of one benchmark block for a text column."""

    @F.pandas_udf(MATCHES)
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = seed_table(block)
        for series in batches:
            found, part, size = [], [], 0
            for value in series:
                part.append(value)
                size += len(value)
                if size >= SLICE_CHARS:
                    found += table.matches(part)
                    part, size = [], 0
            if part:
                found += table.matches(part)
            yield pd.Series(found, dtype=object)

    return matches(text)


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and leaked item: doc_id, item_id, matched_tokens, overlap."""
    texts = documents.select("doc_id", whole_text().alias("text"))
    found = [texts.select("doc_id", leaks_in(F.col("text"), block).alias("leaks")) for block in benchmark_blocks(benchmark)]
    return functools.reduce(DataFrame.unionAll, found).select("doc_id", F.inline("leaks"))


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.

    What one block leaves is stored before the next one, so a task holds one block at a time.
    """
    (leaks,) = fresh_names(documents, "leaks")
    first, *others = benchmark_blocks(benchmark)
    without = lambda rows, block: rows.withColumn(leaks, leaks_in(whole_text(), block)).where(F.size(leaks) == 0).drop(leaks)
    kept = without(documents, first)
    for block in others:
        kept = without(stored(kept, "benchmark-free"), block)
    return kept
