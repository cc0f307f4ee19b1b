"""License notices in documents, found by exact seeds and verified with a bounded number of edits.

A notice with at most k edits still holds one of any k + 1 pieces unchanged. Every
wording below is therefore cut into one piece more than the edits it allows, and one
automaton finds the pieces of all wordings in a single pass. Only around such a seed
does the ``regex`` library compare the whole wording, within the allowed edits, and
return where the notice stands and how many edits it took.

Texts are compared as words in lower case (A-Z only) with one space between them, so
line breaks and punctuation make no difference. A word is a run of digits, letters and
characters beyond ASCII. Names of licenses allow no edits; longer wordings allow one
for every 12 characters, which covers British spellings, typing errors and a changed
or missing short word.

Null texts count as empty. Repeated rows give repeated results, and a table without
rows gives none. Other columns, whatever their names, are not read.
"""

from __future__ import annotations

import functools
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.common import whole_text

#: Names that count only word for word, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Names that continue one of these; an edit would turn one into another, so they allow none either.
LONGER_NAMES = {
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
}
#: Wordings that count with a few edits, and their labels.
WORDINGS = {
    "gnu general public licence": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "apache software license": "apache",
    "apache licence": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "released under the mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
CHARACTERS_PER_EDIT = 12

NOTICES = "n_words long, notices array<struct<label:string,named:boolean,first_word:long,last_word:long,edits:int,likeness:double>>"

# every byte that is no part of a word becomes a space; capitals become small
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


class Wording(NamedTuple):
    """A wording between spaces, its label, the edits it allows and the pattern that verifies it."""

    text: str
    label: str
    edits: int
    pattern: regex.Pattern


class Notice(NamedTuple):
    """A notice found: whether it is one of ``NAMES``, its first and last word, edits and likeness (1 without edits)."""

    label: str
    named: bool
    first_word: int
    last_word: int
    edits: int
    likeness: float


def pieces(text: str, count: int) -> list[tuple[int, str]]:
    """``text`` cut into ``count`` pieces of nearly equal length, with their places."""
    cuts = [len(text) * i // count for i in range(count + 1)]
    return [(start, text[start:end]) for start, end in zip(cuts, cuts[1:], strict=False)]


@functools.cache
def catalogue() -> tuple[list[Wording], ahocorasick.Automaton]:
    """All wordings, and the automaton of their pieces; each piece leads to (wording, place in it)."""
    wordings = []
    for text, label in (NAMES | LONGER_NAMES | WORDINGS).items():
        edits = len(text) // CHARACTERS_PER_EDIT if text in WORDINGS else 0
        text = f" {text} "
        wordings.append(Wording(text, label, edits, regex.compile(f"(?b)(?:{regex.escape(text, literal_spaces=True)}){{e<={edits}}}")))
    places: dict[str, list[tuple[int, int]]] = {}
    for i, wording in enumerate(wordings):
        for start, piece in pieces(wording.text, wording.edits + 1):
            places.setdefault(piece, []).append((i, start))
    automaton = ahocorasick.Automaton()
    for piece, leads in places.items():
        automaton.add_word(piece, (len(piece), leads))
    automaton.make_automaton()
    return wordings, automaton


def words_of(text: str) -> list[str]:
    """The words of a text; A-Z are lower-cased and nothing else."""
    # one byte of a character beyond ASCII never looks like an ASCII one
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).decode().split(" ")


def find_notices(text: str) -> tuple[int, list[Notice]]:
    """The number of words of ``text`` and its notices, by place.

    Notices of one wording do not overlap; those of different wordings may.
    """
    wordings, automaton = catalogue()
    words = [word for word in words_of(text) if word]
    line = f" {' '.join(words)} "
    seeds = sorted({(i, last - size + 1 - place) for last, (size, leads) in automaton.iter(line) for i, place in leads})
    found, wording, free_from = [], None, 0
    for i, begin in seeds:
        if wording is not wordings[i]:
            wording, free_from = wordings[i], 0
        slack = wording.edits
        if begin + slack < free_from:  # another seed of the notice just found
            continue
        match = wording.pattern.search(line, max(begin - slack, free_from, 0), begin + len(wording.text) + slack)
        if match:
            free_from = match.end() - 1  # the space behind it can begin the next one
            found.append((match.start(), match.end(), i, sum(match.fuzzy_counts)))
    if not found:
        return len(words), []
    spaces = list(accumulate((len(word) + 1 for word in words), initial=0))
    notices = [
        Notice(wordings[i].label, i < len(NAMES), bisect_right(spaces, start) - 1, bisect_right(spaces, end - 2) - 1, edits,
               1 - edits / len(wordings[i].text))
        for start, end, i, edits in sorted(found)
    ]
    return len(words), notices


def scan_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_words and ``notices`` of every document, as described at ``Notice``."""

    @F.pandas_udf(NOTICES)
    def notices(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts, found = zip(*map(find_notices, texts), strict=True) if len(texts) else ((), ())
            lists = [[notice._asdict() for notice in each] for each in found]
            yield pd.DataFrame({"n_words": pd.Series(counts, dtype="int64"), "notices": pd.Series(lists, dtype=object)})

    return documents.select("doc_id", notices(whole_text()).alias("_found")).select("doc_id", "_found.*")


def license_digests(documents: DataFrame) -> DataFrame:
    """Per document: words, places and labels of license names, labels of all notices, the likeness of the best
    notice as ``score`` (0 without any), and every notice as label:first_word:last_word:edits."""
    named = F.filter("notices", lambda n: n.named)
    starts = F.transform(named, lambda n: n.first_word)
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n.label))), ",")
    best = F.array_max(F.transform("notices", lambda n: n.likeness))
    written = F.transform("notices", lambda n: F.concat_ws(":", n.label, n.first_word, n.last_word, n.edits))
    return scan_documents(documents).select(
        "doc_id", "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"),
        F.array_join(written, ",").alias("spans"),
    )
