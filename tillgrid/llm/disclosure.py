"""Sanitising personal data by how much terms disclose, in Spark column expressions only.

Personal data with a form of its own (email and IP addresses, card and phone
numbers) is found by patterns; these are the protected entities. Other terms
can give an entity away by keeping its company. The corpus tells how strongly:
with p(entity | term) the share of a term's documents in which it stands next to
the entity, the term carries

    disclosure = pointwise mutual information / information of the entity
               = 1 + log p(entity | term) / -log p(entity)

of the entity's information: 1 if the term is never without it, 0 if they are
independent. Terms at or above ``REMOVE_AT`` are to be removed wherever they
occur, terms at or above ``GENERALISE_AT`` replaced by a general word, provided
that p(entity | term) is no accident: its lower confidence bound must reach
``MIN_SHARE``. Two documents suffice if the term is nowhere else, one never does.
Evidence counts only from different contexts, so a copied passage proves nothing.

Spans are in code points, the end exclusive. Null texts count as empty. Repeated
rows get equal results and count as one document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.common import stored, whole_text

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")

# A match may begin only where a run of its first characters begins or the last match ended (\G);
# this finds the same matches as a search from every character, in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Words on each side of an entity that count as its context.
CONTEXT_WORDS = 5
#: The share of a term's documents that must have it beside the entity, with a confidence of 95%.
MIN_SHARE = 1 / 3
CONFIDENCE = 1.645
#: Documents with less evidence than this can't reach the share.
MIN_EVIDENCE = math.ceil(MIN_SHARE * CONFIDENCE**2 / (1 - MIN_SHARE))
REMOVE_AT = 0.95
GENERALISE_AT = 0.85
#: Disclosing terms that are sent to every executor; more are joined by a shuffle.
BROADCAST_TERMS = 500_000
#: Disclosing terms of all documents that are sent to every executor; with more, the documents are shuffled to theirs.
BROADCAST_MATCHES = 100_000
#: Matches whose positions are added up in one go.
RUN = 64

WORD = r"\p{L}++"


def accepted(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern has the right numbers."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def located(text: Column, pattern: str) -> tuple[Column, Column]:
    """The texts between the matches of a pattern, and the matches."""
    return F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def starts_of(gaps: Column, matches: Column) -> Column:
    """Start of every match, from the lengths of the gaps and matches before it.

    Lengths are added up run by run, so that no long array is copied for each match.
    """
    size = F.size(matches)
    steps = F.zip_with(F.slice(gaps, 1, F.greatest(size, F.lit(0))), matches, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("own")))
    runs = F.transform(F.sequence(F.lit(0), F.floor((size - 1) / RUN).cast("int")), lambda r: F.slice(steps, r * RUN + 1, RUN))
    total = lambda run: F.aggregate(run, F.lit(0), lambda acc, s: acc + s.gap + s.own)
    begins = F.aggregate(runs, F.array(F.lit(0)), lambda acc, run: F.concat(acc, F.array(F.element_at(acc, -1) + total(run))))

    def place(run: Column, begin: Column) -> Column:
        nothing = F.struct(begin.alias("at"), F.array().cast("array<int>").alias("starts"))
        add = lambda acc, s: F.struct((acc.at + s.gap + s.own).alias("at"), F.concat(acc.starts, F.array(acc.at + s.gap)).alias("starts"))
        return F.aggregate(run, nothing, add, lambda acc: acc.starts)

    placed = F.zip_with(runs, F.slice(begins, 1, F.size(runs)), place)
    return F.when(size > 0, F.flatten(placed)).otherwise(F.array().cast("array<int>"))


#: A character without which a kind cannot occur.
MARKS = {"email": "@", "ip": ".", "phone": "+"}


def entity_spans(kind: str, gaps: str, found: str, starts: str) -> Column:
    """The accepted matches of a kind: start, kind, end, match and the text on both sides."""

    def span(match: Column, i: Column) -> Column:
        start = F.get(starts, i)
        return F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(match)).alias("end"),
            match.alias("match"), F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after"),
        )

    return F.filter(F.transform(found, span), lambda s: accepted(kind, s.match))


def with_entities(df: DataFrame, text: str = "text", name: str = "entities") -> DataFrame:
    """``df`` with an array column of the personal data in ``text``, see ``entity_spans``."""
    spans, working = [], []
    for kind, pattern in PATTERNS.items():
        gaps, found, starts = (f"{name}_{kind}_{part}" for part in ("gaps", "found", "starts"))
        between, matches = located(F.col(text), pattern)
        if kind in MARKS:
            here = F.contains(F.col(text), F.lit(MARKS[kind]))
            between, matches = F.when(here, between), F.when(here, matches)
        none = F.array().cast("array<string>")
        df = df.withColumn(gaps, F.coalesce(between, none)).withColumn(found, F.coalesce(matches, none))
        df = df.withColumn(starts, starts_of(F.col(gaps), F.col(found)))
        spans.append(entity_spans(kind, gaps, found, starts))
        working += [gaps, found, starts]
    return df.withColumn(name, F.concat(*spans)).drop(*working)


def identified(documents: DataFrame) -> DataFrame:
    """doc_id, text, and a key of two columns that also serves null and repeated ids."""
    text_hash = F.xxhash64(whole_text())
    return documents.select(
        "doc_id", whole_text().alias("text"), F.coalesce(F.col("doc_id").cast("long"), text_hash).alias("id"), text_hash.alias("text_hash")
    )


def entity_contexts(documents: DataFrame) -> DataFrame:
    """One row per entity and word near it: entity, term, context (a hash of all the words near it), id and text_hash."""
    mentions = with_entities(identified(documents)).select("id", "text_hash", F.inline("entities"))
    value = F.when(F.col("kind") == 0, F.lower("match")).when(F.col("kind") == 1, F.col("match"))
    value = F.coalesce(value, F.regexp_replace("match", "[^0-9]", ""))
    first_words = rf"\A(?:\P{{L}}*+{WORD}){{1,{CONTEXT_WORDS}}}+"
    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    before = words(F.reverse(F.regexp_extract(F.reverse("before"), first_words, 0)))
    near = F.concat(F.reverse(before), words(F.regexp_extract("after", first_words, 0)))
    mentions = mentions.select("id", "text_hash", F.xxhash64("kind", value).alias("entity"), near.alias("near"))
    return mentions.select("id", "text_hash", "entity", F.xxhash64("near").alias("context"), F.explode_outer("near").alias("term"))


def different_words(text: str = "text") -> Column:
    """One row per different word of a text."""
    return F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))))


def term_frequencies(documents: DataFrame, repeats: DataFrame, asked: DataFrame) -> DataFrame:
    """term and term_documents of the terms ``asked`` for at least; ``repeats`` has the number of rows, n, of documents with several.

    If few are asked for, the words of the documents are sorted out where they are read.
    """
    rows = identified(documents).join(repeats, ["id", "text_hash"], "left")
    rows = rows.select((1 / F.coalesce("n", F.lit(1))).alias("share"), different_words().alias("term"))
    if asked.count() <= BROADCAST_TERMS:
        rows = rows.join(F.broadcast(asked), "term", "left_semi")
    return rows.groupBy("term").agg(F.sum("share").alias("term_documents"))


def surely(share: Column, trials: Column) -> Column:
    """Lower confidence bound (Wilson) of a share seen in so many trials."""
    square = CONFIDENCE**2
    spread = CONFIDENCE * F.sqrt(share * (1 - share) / trials + square / (4 * trials * trials))
    return (share + square / (2 * trials) - spread) / (1 + square / trials)


def document_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """id, text_hash and term for each different word of a document that is among ``terms`` (a stored table), with its columns.

    The terms are sent to every executor only if they are few; any number works by a shuffle.
    """
    few = terms.count() <= BROADCAST_TERMS
    words = identified(documents).select("id", "text_hash", different_words().alias("term"))
    return words.join(F.broadcast(terms) if few else terms, "term")


def disclosing_terms(documents: DataFrame) -> DataFrame:
    """term and disclosure (the highest over all entities) of every term at or above ``GENERALISE_AT``."""
    job = "disclosure"
    contexts = stored(entity_contexts(documents), job)
    key = F.struct("id", "text_hash")
    entities = contexts.groupBy("entity").agg(F.count_distinct(key).alias("entity_documents"))
    pairs = contexts.where("term is not null").groupBy("entity", "term").agg(
        F.count_distinct(key).alias("together"), F.count_distinct("context").alias("contexts")
    )
    evidence = F.least("together", "contexts")
    pairs = stored(pairs.where(evidence >= MIN_EVIDENCE).join(entities, "entity"), job)
    repeats = identified(documents).groupBy("id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
    repeats = stored(repeats.where("n > 1"), job)
    total = documents.count() - (repeats.agg(F.sum(F.col("n") - 1)).first()[0] or 0)
    # counted before the join, so that no row per document and term passes through it
    met = term_frequencies(documents, repeats, pairs.select("term").distinct())
    given_term = F.least(F.lit(1.0), F.col("together") / F.col("term_documents"))
    information = -F.log(F.col("entity_documents") / F.lit(float(max(total, 1))))
    share = F.when(information > 0, 1 + F.log(given_term) / information)
    sure = surely(given_term, evidence / given_term) >= MIN_SHARE
    known = pairs.join(met, "term").where(sure).groupBy("term").agg(F.max(share).alias("disclosure"))
    return known.where(F.col("disclosure") >= GENERALISE_AT)


def find_disclosures(documents: DataFrame) -> DataFrame:
    """doc_id, text and ``spans`` (start, kind, end, match; kind as a position in ``KINDS``) of every document, in order."""
    job = "disclosure"
    terms = stored(disclosing_terms(documents), job)
    found = document_terms(documents, terms).groupBy("id", "text_hash").agg(
        F.collect_set(F.when(F.col("disclosure") >= REMOVE_AT, F.col("term"))).alias("removed"), F.collect_set("term").alias("terms")
    )
    found = stored(found, job)
    matches = found.agg(F.sum(F.size("terms"))).first()[0] or 0
    found = F.broadcast(found) if matches <= BROADCAST_MATCHES else found.hint("shuffle_hash")
    rows = identified(documents).join(found, ["id", "text_hash"], "left")
    rows = with_entities(rows)
    any_term = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    none = F.array().cast("array<string>")
    rows = rows.withColumn("pattern", any_term)
    rows = rows.withColumn("gaps", F.coalesce(F.split("text", F.col("pattern"), -1), none))
    rows = rows.withColumn("found", F.coalesce(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), none))
    rows = rows.withColumn("starts", starts_of(F.col("gaps"), F.col("found")))

    def span(match: Column, i: Column) -> Column:
        removed = F.array_contains("removed", F.lower(match))
        kind = F.when(removed, KINDS.index("remove")).otherwise(KINDS.index("generalise"))
        start = F.get("starts", i)
        return F.struct(start.alias("start"), kind.alias("kind"), (start + F.length(match)).alias("end"), match.alias("match"))

    plain = F.transform("entities", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), s.match.alias("match")))
    return rows.select("doc_id", "text", F.array_sort(F.concat(plain, F.transform("found", span))).alias("spans"))


def sanitise(documents: DataFrame) -> DataFrame:
    """doc_id and text with personal data and disclosing terms replaced.

    Entities give way to their kind in brackets, terms to generalise to [TERM], terms to remove to nothing.
    Where spans overlap, the first one's replacement stands for all.
    """
    labels = F.array(*(F.lit(x) for x in ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[TERM]", "")))
    text = F.col("text")

    def add(acc: Column, s: Column) -> Column:
        kept = F.concat(acc.parts, F.array(F.substring(text, acc.at + 1, s.start - acc.at), F.get(labels, s.kind)))
        return F.struct(F.greatest(acc.at, s.end).alias("at"), F.when(s.start >= acc.at, kept).otherwise(acc.parts).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("spans", start, add, lambda acc: F.concat(F.array_join(acc.parts, ""), F.substring(text, acc.at + 1, F.length(text))))
    return find_disclosures(documents).select("doc_id", clean.alias("text"))


def disclosure_digests(documents: DataFrame) -> DataFrame:
    """Per document: counts of each kind of personal data, a SHA-256 of their spans, and the spans of all kinds as text."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s.kind == i)).cast("long")
    entities = F.filter("spans", lambda s: s.kind < len(PATTERNS))
    return find_disclosures(documents).select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)),
        F.sha2(written(entities), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
