"""License notices, spelling variants and Merkle proofs against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tillgrid.llm import license_notices, merkle_manifest, spelling_variants

ODD = "doc_id long, text string, source string, lang string, n_chars long, tree string, word string, `_found` int"
# made-up documents: null and empty fields, a repeated row, an id used twice, one very long word and a very long text
ODD_ROWS = [
    (1, "Plain words, released under the MIT\nLicense.", "a", "en", 44, "x", "y", 1),
    (2, None, None, None, None, None, None, None),
    (3, "", "", "", 0, "", "", 0),
    (None, "No id.", "a", "en", 6, "x", "y", 1),
    (4, "The same row twice.", "a", "en", 19, "x", "y", 1),
    (4, "The same row twice.", "a", "en", 19, "x", "y", 1),
    (4, "The same id.", None, "en", 12, "x", "y", 1),
    (5, "a" * 70_000, "a", "en", 70_000, "x", "y", 1),
    (6, "Colour and color. " * 20_000, "a", "en", 360_000, "x", "y", 1),
]


def least_edits(wording: str, line: str) -> int:
    """Edits between ``wording`` and the part of ``line`` that is most like it."""
    row = [0] * (len(line) + 1)
    for i, letter in enumerate(wording, 1):
        above, row = row, [i]
        for j, other in enumerate(line, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_notices_are_found_up_to_the_edits_they_allow():
    draw = random.Random(3)
    wordings, _ = license_notices.catalogue()
    for _ in range(400):
        wording = draw.choice(wordings)
        # a made-up notice with a few letters changed, added or left out
        letters = list(wording.text.strip())
        for _ in range(draw.randint(0, wording.edits + 2)):
            at = draw.randrange(len(letters))
            letters[at:at + draw.randint(0, 1)] = draw.choice(["", "e", "q", " x"])
        text = f"one two {''.join(letters)} three"
        count, found = license_notices.find_notices(text)
        line = f" {' '.join(text.split())} "
        assert count == len(text.split())
        expected = {(w.label, least_edits(w.text, line)) for w in wordings if least_edits(w.text, line) <= w.edits}
        assert {(n.label, n.edits) for n in found} >= expected
        assert {n.label for n in found} == {label for label, _ in expected}


def test_license_names_stand_where_their_words_do(spark):
    texts = ["CC BY cc-by, MIT license mit LICENSE.", "The Apache\nLicense; apache licenses", "emit license", "ünder GNU general public license 2", ""]
    rows = {r.doc_id: r for r in license_notices.license_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(k, label) for name, label in license_notices.NAMES.items() for k in range(len(words)) if words[k:k + len(name.split())] == name.split()]
        row = rows[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def edited(a: str, b: str) -> bool:
    """Whether the words differ by exactly one letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("alphabet", ["ab", "abcdé", "abcdefghijklmnopq"])
def test_variants_match_all_pairs(spark, alphabet):
    draw = random.Random(len(alphabet))
    counts = {}
    for _ in range(150):  # made-up words, among them many with repeated bigrams
        word = "".join(draw.choices(alphabet, k=draw.randint(5, 8)))
        at = draw.randrange(len(word))
        for variant in (word, word[:at] + word[at + 1:], word[:at] + "b" + word[at:]):
            if len(variant) >= 5:
                counts[variant] = draw.choice([3, 3, 4, 6, 8, 12, 50])
    got = {r.word: r for r in spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    forms = {}
    for word, n in counts.items():
        near = [other for other in counts if edited(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), forms[word])
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root and got[word].form_n == counts.get(forms[word])


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_proofs_lead_to_the_root_over_several_rounds(spark):
    sizes = {None: 4, "": 1, "a": 100, "b": 9, "é": 28}  # blocks of 9 nodes: one to three rounds
    rows = [(i, source, sha(f"{source} {i}")) for source, size in sizes.items() for i in range(size)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(7)
    proofs = merkle_manifest.prove(leaves, levels=2)
    proofs = proofs.withColumn("folded", merkle_manifest.folded_root(F.col("leaf"), F.col("siblings"))).collect()
    subroots = {source: plain_root([leaf for _, s, leaf in rows if s == source]) for source in sizes}
    root = plain_root(list(subroots.values()))
    assert sorted((r.doc_id, str(r.source), r.leaf) for r in proofs) == sorted((i, str(s), leaf) for i, s, leaf in rows)
    assert all((r.subroot, r.root, r.folded) == (subroots[r.source], root, root) for r in proofs)


def test_odd_documents(spark):
    documents = spark.createDataFrame(ODD_ROWS, ODD)
    licenses = license_notices.license_digests(documents)
    assert licenses.count() == len(ODD_ROWS) and licenses.where("base_labels = 'mit'").count() == 1
    words = spelling_variants.word_counts(spelling_variants.words_in(documents))
    variants = [(r.word, r.form, r.n_near) for r in spelling_variants.group_variants(words).collect()]
    assert sorted(variants) == [("color", None, 1), ("colour", None, 1)]
    long_words = spark.createDataFrame([("a" * 7_000, 3), ("a" * 7_001, 9), ("b" * 7_000, 3)], "word string, n long")
    assert spelling_variants.group_variants(long_words).where("form_n = 9").count() == 1
    proofs = merkle_manifest.manifest(documents).collect()
    assert len(proofs) == len(ODD_ROWS) and len({r.root for r in proofs}) == 1
    copies = [r.siblings for r in proofs if r.doc_id == 4 and r.source == "a"]
    assert len(copies) == 2 and copies[0] != copies[1]
    none = documents.where("doc_id < 0")
    assert license_notices.license_digests(none).count() == merkle_manifest.manifest(none).count() == 0
    assert spelling_variants.group_variants(spelling_variants.word_counts(spelling_variants.words_in(none))).count() == 0
