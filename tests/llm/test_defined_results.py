"""Results at the edges: short benchmark items, malformed addresses, no labels, and the whole pipeline."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

import corpus_pipeline
from tillgrid.llm import benchmark_leaks, html_text, line_templates, quality_rules, web_archive

WORDS = [f"w{i}" for i in range(60)]


@pytest.mark.parametrize("length,changed", [(8, 1), (10, 2), (12, 2), (13, 2), (15, 3), (17, 3), (20, 4)])
def test_leaks_are_found_wherever_words_are_replaced(length, changed):
    item = WORDS[:length]
    table = benchmark_leaks.SeedTable([(1, " ".join(item))])
    texts = [" ".join("other" if i in places else word for i, word in enumerate(item)) for places in combinations(range(length), changed)]
    assert all(found for found in table.matches(texts))


def test_short_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "yes"), (3, "...")], "item_id long, text string")
    texts = ["He asked: who wrote Faust, and when?", "who wrote about Faust", "Yes, who knows who wrote", "who wrote"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.leaked_items(documents, benchmark).collect()}
    assert found == {(0, 1), (2, 2)}


def test_benchmark_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks.benchmark_blocks, "__defaults__", (100,))
    items = [(i, " ".join(WORDS[i : i + 12])) for i in range(0, 40, 4)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert len(benchmark_leaks.benchmark_blocks(benchmark)) > 3
    documents = spark.createDataFrame([(i, f"before {text} after") for i, text in items] + [(99, "nothing of it"), (None, None)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.leaked_items(documents, benchmark).collect()}
    assert found == {(i, i) for i, _ in items}
    assert {r.doc_id for r in benchmark_leaks.drop_leaking(documents, benchmark).collect()} == {99, None}


def test_different_statements_of_one_form_stay(spark):
    texts = {1: "The chairman of the board for this year is Anna\nOrder 17 left the house at 9:30 today",
             2: "The chairman of the board for this year is Boris\nOrder 4 left the house at 11:05 today"}
    # made up: the same notice with another name in twelve documents
    notice = "This copy was printed for the private use of {} and for no other purpose"
    texts |= {i: f"{WORDS[i]}\n{notice.format(WORDS[i])}" for i in range(10, 22)}
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == texts | {2: texts[2].split("\n")[0]} | {i: WORDS[i] for i in range(11, 22)}


def test_pages_with_malformed_addresses_are_archived(spark):
    urls = ["http://a]b/x", "http://a℀b.com/", "http://[::1/", "http://[::1]:80/y", "", None, "no address"]  # made up
    pages = spark.createDataFrame([(i, url, f"<p>{i}</p>") for i, url in enumerate(urls)], "page_id long, url string, html string")
    assert sorted((r.page_id, r.payload_bytes) for r in web_archive.archive_round_trip(pages).collect()) == [(i, 8) for i in range(len(urls))]


def test_quality_without_labels(spark):
    documents = spark.createDataFrame([(1, ""), (2, "Some words.")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r.doc_id, r.predicted) for r in quality_rules.quality_scores(documents, labels).collect()} == {(1, 1), (2, 1)}
    statistics = quality_rules.with_statistics(documents, "s").where("doc_id = 1").select("s.capitals", "s.digits", "s.signs").first()
    assert tuple(statistics) == (0, 0, 0)


def made_up_tables(spark, folder, documents):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(row[0], int(row[0] % 10 != 0)) for row in documents], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(WORDS[:20]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_keeps_clean_documents_only(spark, scratch):
    draw = random.Random(5)
    prose = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    texts = {i: "$$$ 123 " * 40 if i % 10 == 0 else f"{prose(60)}." for i in range(1, 100)}
    texts[41] = texts[42] = texts[43]                              # copies
    texts[55] = f"{prose(30)} {' '.join(WORDS[:20])} {prose(30)}"  # holds the benchmark item
    made_up_tables(spark, scratch, [(i, text, "en", "s", len(text)) for i, text in texts.items()])
    got = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch).collect()}
    clean = {i for i in texts if i % 10 and i not in (41, 42, 43, 55)}
    assert clean <= got.keys() and not {i for i in texts if i % 10 == 0} & got.keys() and 55 not in got
    assert len([i for i in (41, 42, 43) if got.get(i)]) == 1 and min(got[i] for i in clean) > 60


def test_pipeline_of_empty_tables(spark, scratch):
    made_up_tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


PROSE = "This is a long sentence of the article that has all the words it needs to be content of the page."
# made-up pages: names with more to them than a side part, omitted end tags, and an article element that is a teaser
PAGES = {
    f'<article><p>{PROSE}<section id="related-work"><p>{PROSE}</section><div class="related-posts"><p>Read this too</div></article>': [PROSE] * 2,
    f'<article><div class="search-algorithms"><p>{PROSE}</div></article>': [PROSE],
    f'<article><div class="entry-header"><h1>The title</h1></div><p>{PROSE}</article>': ["The title", PROSE],
    f"<head><title>t</title><body><p>{PROSE}": [PROSE],
    f'<table><tr><td class="sidebar">menu<td>{PROSE}</table>': [PROSE],
    f"<article><h2>Teaser</h2></article><div><p>{PROSE}<p>{PROSE}</div>": [PROSE] * 2,
    f"<p>{PROSE}" * 3_000: [PROSE] * 3_000,
}


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_article_text_is_kept(page):
    assert [line for line in html_text.main_text(page).split("\n") if line != "Teaser"] == PAGES[page]
