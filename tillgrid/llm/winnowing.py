"""Document fingerprints by winnowing, in Spark column expressions only.

The words of a text are hashed in overlapping grams of K words. Of every W
consecutive grams the one with the smallest hash is chosen, the rightmost of equal
ones, and kept with its position. Any passage of at least K + W - 1 words that two
texts share therefore leaves at least one common hash in both fingerprints, and
passages shorter than K words leave none.

Words are separated by white space and compared in lower case. A text of fewer
than K words is one gram, an empty or null text the gram of one empty word, so
every text has a fingerprint and equal texts have equal ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.llm.common import whole_text

GRAM_WORDS = 4
WINDOW_GRAMS = 8
#: Bits of a packed gram that hold its position; the 36 above them hold its hash.
POSITION_BITS = 27
#: Characters of text in one bucket of neighbouring documents.
BUCKET_CHARS = 1_000_000
MAX_BUCKETS = 40_000


def words_of(text: Column) -> Column:
    """The lower-case words of a text."""
    return F.split(F.lower(text), r"\s+")


def packed_grams(words: Column, gram: int = GRAM_WORDS) -> Column:
    """Each gram as one number that orders by hash and, for equal hashes, from right to left."""
    last = (1 << POSITION_BITS) - 1

    def pack(i: Column) -> Column:
        hashed = F.xxhash64(*(F.get(words, i + n) for n in range(gram)))
        return F.shiftleft(F.shiftrightunsigned(hashed, 64 - 36), POSITION_BITS).bitwiseOR((last - i).cast("long"))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0))), pack)


def window_minima(grams: Column, window: int = WINDOW_GRAMS) -> Column:
    """The chosen gram of every window, each gram once, in order of position."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(grams) - window + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(grams, i, window))))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text`` as an array of packed grams in column ``name``.

    Words and grams are columns of their own on the way, so that neither is worked out per use.
    """
    words, grams = f"{name}_words", f"{name}_grams"
    return (
        df.withColumn(words, words_of(F.col(text)))
        .withColumn(grams, packed_grams(F.col(words)))
        .withColumn(name, window_minima(F.col(grams)))
        .drop(words, grams)
    )


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: hash@position of every chosen gram, the hash in hexadecimal."""
    last = (1 << POSITION_BITS) - 1
    one = lambda g: F.concat(F.hex(F.shiftright(g, POSITION_BITS)), F.lit("@"), last - g.bitwiseAND(F.lit(last).cast("long")))
    return F.array_join(F.transform(fingerprint, one), " ")


def likeness(left: Column, right: Column) -> Column:
    """Share of the two fingerprints' distinct hashes that both have, from 0 to 1 (Dice coefficient)."""
    hashes = lambda f: F.array_distinct(F.transform(f, lambda g: F.shiftright(g, POSITION_BITS)))
    a, b = hashes(left), hashes(right)
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint (array of packed grams) of every document."""
    return with_fingerprint(documents.select("doc_id", whole_text().alias("text")), "text", "fingerprint").drop("text")


def bucket_of(doc_id: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie below an id; a first look at every k-th bound narrows the second."""
    if not bounds:
        return F.lit(0)
    step = max(1, int(len(bounds) ** 0.5))
    below = lambda values: F.size(F.filter(values, lambda bound: bound < doc_id))
    coarse = below(F.lit(bounds[step - 1 :: step])) * step
    return F.coalesce(coarse + below(F.slice(F.lit(bounds), coarse + 1, step)), F.lit(-1))


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id, text, fingerprint, and text and fingerprint of the next document in descending doc_id.

    The document after the last is the first. Equal ids are ordered by the hash of
    their texts, null ids come last. Documents are gathered in buckets of
    neighbouring ids, bounded by estimated quantiles, and the first document of
    each bucket also closes the bucket before it: no task orders the whole table,
    and each text is shuffled once.
    """
    own = documents.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    size = own.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = int(min(MAX_BUCKETS, size // BUCKET_CHARS + 1))
    shares = [i / buckets for i in range(1, buckets)]
    bounds = own.agg(F.percentile_approx("doc_id", shares, 20 * buckets)).first()[0] if shares else None
    own = own.withColumn("bucket", bucket_of(F.col("doc_id"), sorted(set(bounds or []))))

    # at most one row per bucket from here to the join
    place = F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "text_hash")
    firsts = own.groupBy("bucket").agg(F.max(place).alias("first"))
    downwards = Window.orderBy(F.desc("bucket"))
    closing = F.coalesce(F.lag("bucket").over(downwards), F.min("bucket").over(Window.partitionBy()))
    firsts = firsts.select("first.*", closing.alias("closes"))
    ids = own.withColumn("id", F.coalesce("doc_id", F.lit(-(2**63)))).drop("bucket")
    closers = ids.join(F.broadcast(firsts), ["id", "text_hash"]).select("doc_id", "text", "text_hash", F.col("closes").alias("bucket"))

    rows = own.withColumn("closer", F.lit(False)).unionByName(closers.withColumn("closer", F.lit(True)))
    rows = with_fingerprint(rows.repartition("bucket"), "text", "fingerprint")
    order = Window.partitionBy("bucket").orderBy("closer", F.desc_nulls_last("doc_id"), F.desc("text_hash"))
    following = F.lead(F.struct("text", "fingerprint")).over(order)
    return rows.withColumn("next", following).where(~F.col("closer")).select(
        "doc_id", "text", "fingerprint", F.col("next.text").alias("next_text"), F.col("next.fingerprint").alias("next_fingerprint")
    )


def edit_robustness(documents: DataFrame) -> DataFrame:
    """How fingerprints react when the second half of a text is replaced.

    The last floor(n_chars / 2) code points of each text give way to as many from the
    start of the next document's text. Returns doc_id, n_chars, the edited text's
    SHA-256, both fingerprints as text, and the likeness of the text's fingerprint to
    the edited text's and to the next document's.
    """
    rows = with_next_text(documents).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    rows = with_fingerprint(rows.withColumn("edited", edited), "edited", "edited_fingerprint")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("fingerprint")).alias("fingerprint"), written(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
