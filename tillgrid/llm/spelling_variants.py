"""Groups of spelling variants: words of a corpus that differ by one letter.

Two words within one edit of each other share a rare pair of letters. In detail, a
word's *prefix* is its three bigrams that occur in the fewest words, and its *pivots*
are the two cheapest bigrams of the prefix that don't overlap. One edit cannot change
both pivots, so of two such words, the one whose prefix ends with the rarer bigram has
a pivot in the other's prefix (Deng, Li and Feng, "A pivotal prefix based filtering
algorithm for string similarity search", 2014). Pivots are therefore joined with
prefixes. As there are few bigrams and many words, the place counts too: the edit is
either behind the first pivot or before the second, so the word is unchanged on the
pivot's other side, and one half of the changed side is unchanged as well. Hashes of
these parts are what is joined. The edit distance of every pair that meets is computed.

A word's *form* is its most frequent near word if that is at least twice as frequent;
following forms to the end gives the word's *root*. Frequencies double at every step,
so a chain has no circle.

Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null texts
have no words, a table without rows gives none, repeated rows count again, and a word
may be of any length. Other columns, whatever their names, are not read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.common import stored, whole_text

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form must be so many times as frequent as the word.
DOMINANCE = 2
PREFIX_GRAMS = 3
SHORT_LETTERS = 100

JOB = "spelling-variants"


def words_in(documents: DataFrame) -> DataFrame:
    """(doc_id, word) of every word occurrence."""
    lowered = F.translate(whole_text(), string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))


def word_counts(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words long and frequent enough."""
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def _cheapest_pair(prefix: Column) -> Column:
    """The places of the two grams of a prefix that don't overlap and occur in the fewest words together.

    For each gram taken as the later one, the best earlier one is the cheapest that ends before it.
    """
    before = lambda late: F.array_min(F.filter(prefix, lambda early: early.place <= late.place - 2))
    ending = F.transform(prefix, lambda late: F.struct(late.alias("late"), before(late).alias("early")))
    pairs = F.transform(
        F.filter(ending, lambda pair: pair.early.isNotNull()),
        lambda pair: F.struct((pair.late.often + pair.early.often).alias("cost"), pair.early.alias("early"), pair.late.alias("late")),
    )
    best = F.array_min(pairs)
    return F.array(best.early.place, best.late.place)


def with_grams(words: DataFrame) -> DataFrame:
    """``words(id, word)`` with the places of the bigrams in its ``prefix``, of its two ``pivots``, and the ``last`` of the prefix.

    Bigrams are ordered by the number of times that words have them, and then by their letters. A prefix
    includes every occurrence of its last bigram.
    """
    lettered = words.select("id", F.split("word", "").alias("each"))
    pairs = F.transform(F.slice("each", F.lit(2), F.size("each")), lambda letter, i: F.concat(F.get("each", i), letter))
    grams = lettered.select("id", F.posexplode(pairs).alias("place", "gram"))
    often = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("often"))  # bounded by the pairs of letters
    often = often.select("gram", F.struct("often", "gram").alias("rank"), "often")
    ranked = grams.join(often, "gram").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("rank", (F.col("place") + 1).alias("place"), "often"))).alias("grams")
    )
    ranked = ranked.withColumn("last", F.element_at("grams", PREFIX_GRAMS).rank)
    prefix = F.filter("grams", lambda gram: gram.rank <= F.col("last"))
    places = ranked.select(
        "id", "last", F.transform(prefix, lambda gram: gram.place).alias("prefix"), _cheapest_pair(F.slice("grams", 1, PREFIX_GRAMS)).alias("pivots")
    )
    return words.join(places, "id")


def _keys(place: Column, change_follows: bool, longer: int = 0) -> list[Column]:
    """Two hashes of ``word`` for a bigram at ``place`` that is unchanged, with the one edit behind it (or before it).

    The word is then the same up to the bigram's end, and so is the nearer or the farther half of the rest. ``longer``
    is by how many letters the other word, whose rest is halved, is longer.
    """
    letters = F.length("word")
    rest = (letters - place - 1 if change_follows else place - 1) + longer
    near = F.floor(rest / 2).cast("int")
    far = rest - near
    if change_follows:
        halves = [F.substring("word", F.lit(1), place + 1 + near)], [F.substring("word", F.lit(1), place + 1), F.substring("word", letters - far + 1, far)]
    else:
        halves = [F.substring("word", place - near, letters)], [F.substring("word", F.lit(1), far), F.substring("word", place, letters)]
    return [F.when(rest >= 0, F.xxhash64(F.lit(2 * i + change_follows), rest, *half)) for i, half in enumerate(halves)]


def near_pairs(words: DataFrame) -> DataFrame:
    """The pairs (a, b), a < b, of ``words`` (distinct, four letters or more) that differ by exactly one inserted,
    deleted or replaced letter."""
    words = stored(words.select(F.monotonically_increasing_id().alias("id"), "word"), JOB)
    grams = stored(with_grams(words), JOB)
    # long words are compared at the end only, as they can have many keys
    short = F.when(F.length("word") <= SHORT_LETTERS, F.col("word"))
    prefix_keys = F.flatten(F.transform("prefix", lambda place: F.array(*_keys(place, True), *_keys(place, False))))
    first, second = F.array_min("pivots"), F.array_max("pivots")
    pivot_keys = F.array(*(key for longer in (-1, 0, 1) for key in _keys(first, True, longer) + _keys(second, False, longer)))
    of = lambda side, keys: grams.select(
        F.col("id").alias(side), F.col("last").alias(f"last_{side}"), short.alias(f"word_{side}"), F.explode(F.array_distinct(keys)).alias("key")
    )
    close = F.coalesce(F.levenshtein("word_a", "word_b", 1) == 1, F.lit(True))
    met = of("a", pivot_keys).join(of("b", prefix_keys), "key").where("last_a <= last_b and a != b").where(close)
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(words.select(F.col("id").alias(side), F.col("word").alias(f"word_{side}")), side)
    near = pairs.where(F.levenshtein("word_a", "word_b", 1) == 1)
    return near.select(F.least("word_a", "word_b").alias("a"), F.greatest("word_a", "word_b").alias("b"))


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) of every word of ``forms(word, form)``; each round doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root")), JOB)
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), JOB)
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            return steps


def group_variants(counts: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """word, form, root, n, n_near and form_n of every row of ``counts(word, n)``.

    ``n_near`` counts the near words. Of near words equally frequent, the smallest is the form.
    """
    counts = stored(counts.select("word", "n"), JOB)
    pairs = near_pairs(counts)
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    both = both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    ample = F.col("best.near_n") >= dominance * F.col("n")
    formed = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(ample, F.col("best.near")).alias("form"), F.when(ample, F.col("best.near_n")).alias("form_n"),
    ), JOB)
    roots = with_roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
