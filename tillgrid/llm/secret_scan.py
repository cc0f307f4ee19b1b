"""Secret scanning: keyword automaton, regular expressions anchored at its hits, then checksums.

One pass of an Aho-Corasick automaton finds every place where a credential can
start: assignment keywords and vendor prefixes. Only there do the regular
expressions run, anchored at the hit. Tokens that carry a checksum of their own
(GitHub and npm access tokens end in the base-62 CRC-32 of their random part)
count only if it is right. Hexadecimal keys have no keyword, so runs of 32 or
more digits are searched for in the whole text.

Kinds: ``assign`` (a value of 8 or more characters given to a password-like
name), ``access`` (AKIA and at least 12 more capitals or digits), ``hex`` and
``checked`` (tokens with a valid checksum). Matches of one kind never overlap;
one that fails its length or checksum is dropped and not tried again inside.
Null texts count as empty. Repeated rows give repeated results.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.common import whole_text

KINDS = ("assign", "access", "hex", "checked")

ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_NAMES), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def token_checksum(random_part: str) -> str:
    """Six base-62 digits of the CRC-32 of a token's random part."""
    value, digits = zlib.crc32(random_part.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return token_checksum(match[1]) == match[2]


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in ``text``, by start and then in the order of ``KINDS``."""
    patterns = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED}
    free_from = dict.fromkeys(patterns, 0)
    found = [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    # lower-casing the bytes touches ASCII letters only, so positions stay those of the text
    lowered = text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    hits = sorted((last - size + 1, kind) for last, (kind, size) in _keywords().iter(lowered))
    for start, kind in hits:
        if start < free_from[kind]:
            continue
        match = patterns[kind].match(text, start)
        if match:
            free_from[kind] = match.end()
            if _accepted(kind, match):
                found.append((start, kind, match.end()))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def scan_documents(documents: DataFrame) -> DataFrame:
    """doc_id and ``secrets``, an array of (kind, start, end) in code points, for every document."""

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def secrets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [[{"kind": k, "start": s, "end": e} for s, k, e in find_secrets(text)] for text in texts], dtype=object
            )

    return documents.select("doc_id", secrets(whole_text()).alias("secrets"))


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document: counts of each kind, a SHA-256 of the spans without checksummed tokens, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    plain = F.filter("secrets", lambda s: s.kind != "checked")
    return scan_documents(documents).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(plain), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
