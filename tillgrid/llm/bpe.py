"""Byte-level BPE encoding and decoding with a local rank file.

Each text is encoded by the tiktoken library from the ranks in a file that every
executor can read. Long texts are first cut where a run of white space begins:
no match of the split pattern spans such a place, and the part before it ends
in a visible character, so the pieces give exactly the ids of the whole text.
Decoding joins the raw bytes of the ids; nothing is replaced or normalised.

Null texts count as empty and give no ids. Repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.common import whole_text

#: What the ranks were made for: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text encoded at once.
PIECE_CHARS = 65_536

_GAP = re.compile(r"(?<=\S)\s")


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, read once per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Parts of at least ``size`` characters, cut only where white space follows a visible character."""
    start = 0
    while len(text) - start > size:
        gap = _GAP.search(text, start + size)
        if gap is None:
            break
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of ``text`` without special tokens."""
    parts = [encoding.encode_ordinary(piece) for piece in safe_pieces(text)]
    return np.concatenate([np.asarray(part, dtype=np.uint32) for part in parts])


def encode(text: Column, ranks: str) -> Column:
    """The ids of a text column, as an array of int."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks)
        for texts in batches:
            yield pd.Series([encode_text(encoding, text).astype(np.int32) for text in texts], dtype=object)

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The raw bytes of an id column; null ids give null."""

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks)
        for rows in batches:
            yield pd.Series([None if row is None else encoding.decode_bytes(row.tolist()) for row in rows], dtype=object)

    return raw(ids)


def tokenize_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """doc_id, token_ids and n_tokens of every document."""
    encoded = documents.select("doc_id", encode(whole_text(), ranks).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def token_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 of its ids (little-endian, 32 bits each) and of the decoded bytes.

    Encodes and decodes inside one task, so the ids of a long text are never sent back to the JVM.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encode_text(encoding, text)
                decoded = encoding.decode_bytes(ids.tolist())
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests(whole_text()).alias("d")).select("doc_id", "d.*")
