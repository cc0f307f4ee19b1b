"""Every operator on nulls, empty and repeated texts, clashing extra columns and empty tables."""

from __future__ import annotations

import pytest

from tillgrid.llm import (
    benchmark_leaks, bpe, disclosure, html_text, line_templates, near_duplicates, quality_rules, secret_scan, web_archive, winnowing,
)

DOCUMENTS = "doc_id long, text string, id long, text_hash string, `_id` int, n_chars long"
# made-up documents: a null and an empty text, a null id, a repeated row and one long word
ROWS = [
    (1, "One line of plain words that says nothing much.\nAnd another one.", 5, "x", 1, 65),
    (2, None, None, None, None, None),
    (3, "", 5, "x", 1, 0),
    (None, "A text without an id.", 5, "x", 1, 21),
    (4, "The same row twice.", 5, "x", 1, 19),
    (4, "The same row twice.", 5, "x", 1, 19),
    (5, "a" * 70_000, 5, "x", 1, 70_000),
]
RULES = quality_rules.RuleEnsemble((quality_rules.Rule((("signs", True, 0.5),), -9.0),), 2.0)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS)


def benchmark(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, "too short")], "item_id long, text string")


PER_DOCUMENT = {
    "disclosure": lambda spark, d: disclosure.disclosure_digests(d),
    "sanitise": lambda spark, d: disclosure.sanitise(d),
    "winnowing": lambda spark, d: winnowing.edit_robustness(d),
    "lines": lambda spark, d: line_templates.drop_recurring_lines(d),
    "quality": lambda spark, d: quality_rules.score_quality(d, RULES),
    "leaks": lambda spark, d: benchmark_leaks.drop_leaking(d, benchmark(spark)),
    "tokens": lambda spark, d: bpe.token_digests(d, bpe.rank_file()),
    "duplicates": lambda spark, d: near_duplicates.duplicate_classes(d),
    "secrets": lambda spark, d: secret_scan.secret_digests(d),
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_result_per_document(spark, documents, name):
    got = PER_DOCUMENT[name](spark, documents)
    assert got.count() == len(ROWS)
    if name in ("lines", "leaks"):
        assert got.columns == documents.columns
    assert PER_DOCUMENT[name](spark, documents.where("doc_id < 0")).count() == 0


def test_one_document_stays_per_class(spark, documents):
    kept = near_duplicates.keep_one_per_class(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "4", "5", "None"]


def test_odd_pages(spark):
    rows = [(1, "http://a.example/x", None), (2, None, ""), (3, "http://a.example/x", "<p>Hi</p>"), (None, "b", "<p>Hi</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted((r.n_chars, r.text) for r in html_text.extract_pages(pages).collect()) == [(0, ""), (0, ""), (2, "Hi"), (2, "Hi")]
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.archive_round_trip(pages).collect()}
    assert got == {1: (0, "revisit", 2), 2: (0, "response", None), 3: (9, "response", None), None: (9, "revisit", 3)}
    assert web_archive.archive_round_trip(pages.where("page_id < 0")).count() == 0
