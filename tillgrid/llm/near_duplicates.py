"""Near-duplicate documents by DartMinHash sketches, banded joining and exact checks.

1. Every text gets a sketch (see ``dart_sketch``) and one key per band of it.
   Equal texts are one text from here on, however many copies there are.
2. Texts that share a key are candidates. Instead of pairing all of them, each is
   compared with two leaders of the key: first the text that meets most others, as
   copies of one original lie nearest to it, then one picked at random among those
   that are not linked with the first. A text has up to 20 keys and so meets up to
   20 second leaders.
3. A pair is linked if the weighted Jaccard similarity of its five-word shingles
   is 0.8 or more, counted exactly from the texts.
4. Candidates that are still unconnected are compared where they can be similar at
   all (see ``pairs_sharing_changes``), so no link between candidates is lost.
5. Connected texts form a class, named by its smallest doc_id.

Work grows with the number of texts and links, except in step 4: in a large group of
remote copies many texts share changes by chance, and each such pair is compared.
Null texts count as empty; texts without words are near-duplicates of equal texts
only. A document without an id is known by the hash of its text. Repeated rows
are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.common import fresh_names, stored, text_slices, whole_text
from tillgrid.llm.dart_sketch import band_keys, shingle_cells, sketch

SIMILARITY = 0.8


def _array_of(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, 2):
        cells, owners = shingle_cells(part.column(2))
        keys = band_keys(sketch(cells, owners, len(part)))
        worded = np.bincount(owners, minlength=len(part)) > 0
        lists = _array_of(keys[worded].ravel(), worded * keys.shape[1], pa.int64())
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], names=["id", "text_hash", "keys"])


def _cell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, 1):
        cells, owners = shingle_cells(part.column(1))
        short = cells.astype(np.uint32).view(np.int32)
        lists = _array_of(short, np.bincount(owners, minlength=len(part)), pa.int32())
        yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["text_hash", "cells"])


def identified(documents: DataFrame) -> DataFrame:
    """id, text_hash and text of every document."""
    text_hash = F.xxhash64(whole_text())
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), text_hash).alias("id"), text_hash.alias("text_hash"), whole_text().alias("text")
    )


def connected(links: DataFrame, job: str) -> DataFrame:
    """(node, label) of every node of ``links(a, b)``; label is the smallest node it is connected with.

    Each round every node takes the smallest label among its neighbours and then
    that label's own label, so the rounds grow with the logarithm of the longest chain.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), job)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = stored(labels, job)
    while True:
        offers = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("offer"))
        step = labels.join(offers, labels.node == offers.a).select("node", F.col("label").alias("old"), F.least("label", "offer").alias("near"))
        via = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        step = stored(step.join(via, "near").select("node", "old", F.least("near", "far").alias("label")), job)
        labels = step.select("node", "label")
        if step.where("label != old").isEmpty():
            return labels


def similar_pairs(pairs: DataFrame, cells: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) of text hashes whose cells overlap by at least ``similarity``."""
    of = lambda side: cells.select(F.col("text_hash").alias(side), F.col("cells").alias(f"cells_{side}"))
    common = F.size(F.array_intersect("cells_a", "cells_b"))
    together = F.size("cells_a") + F.size("cells_b")
    return pairs.join(of("a"), "a").join(of("b"), "b").where(common >= similarity * (together - common)).select("a", "b")


def pairs_sharing_changes(led: DataFrame, cells: DataFrame, labels: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) of texts with one leader and different labels that can reach ``similarity``.

    The changes of a text are the cells that only it or only its leader has. Let w be
    the number of cells it lacks plus ``similarity`` times the number it adds, and v be
    w less (1 - similarity) times the leader's cells; v is positive for texts unlike the
    leader. Then a and b are similar if and only if they share at least
    (v(a) + w(b)) / (1 + similarity) changes. Texts that share n changes also share
    one when the n - 1 most frequent changes of each are left out, so only the
    rarer changes are joined.
    """
    job = "near-duplicates"
    led = led.select("leader", "text_hash").distinct().join(labels, "text_hash")
    mixed = led.groupBy("leader").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    led = led.join(mixed.select("leader"), "leader")
    of_leader = cells.select(F.col("text_hash").alias("leader"), F.col("cells").alias("led_by"))
    changed = led.join(cells, "text_hash").join(of_leader, "leader").select(
        "leader", "text_hash", "label", F.size("led_by").alias("size"),
        F.array_except("led_by", "cells").alias("lacks"), F.array_except("cells", "led_by").alias("adds"),
    )
    w = F.size("lacks") + similarity * F.size("adds")
    changed = changed.withColumn("w", w).withColumn("v", w - (1 - similarity) * F.col("size"))
    # rounding must not raise a bound
    slack = 1e-6
    changed = stored(changed.select(
        "leader", "text_hash", "label", "w", "v", F.concat("lacks", "adds").alias("changes"), (F.col("v") > -slack).alias("unlike"),
        # changes shared with a similar text that is unlike the leader, and with one that is like it
        F.greatest(F.floor(F.col("w") / (1 + similarity) - slack) + 1, F.ceil(F.col("v") - slack)).alias("with_unlike"),
        F.greatest(F.ceil(F.col("v") - slack), F.lit(1)).alias("with_like"),
    ), job)
    each = changed.select("leader", "text_hash", F.explode("changes").alias("change"))
    often = stored(each.groupBy("leader", "change").agg(F.count(F.lit(1)).alias("often")).where("often > 1"), job)
    ranked = each.join(often, ["leader", "change"]).groupBy("leader", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("often", "change"))).alias("ranked")
    )
    # changes that no other text has come first in the order and are left out here
    place = F.col("place") + F.size("changes") - F.size("ranked")
    rare = changed.join(ranked, ["leader", "text_hash"]).select("*", F.posexplode("ranked").alias("place", "found")).select(
        "leader", "text_hash", "label", "unlike", "w", "v", F.col("found.change").alias("change"), (F.size("changes") - place).alias("left"),
        (place <= F.size("changes") - F.col("with_unlike")).alias("rare"),
        (F.col("unlike") & (place <= F.size("changes") - F.col("with_like"))).alias("known"),
    )
    rare = stored(rare.where("rare or known"), job)
    # of two texts with different labels, one at least lacks the change's most frequent label
    sizes = rare.groupBy("leader", "change", "label").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("leader", "change").agg(F.max(F.struct("size", "label")).alias("main"), F.min("label").alias("low"), F.max("label").alias("high"))
    main = stored(main.where("low < high").select("leader", "change", F.col("main.label").alias("main")), job)
    rare = rare.join(main, ["leader", "change"])
    one, other = rare.where("label != main").alias("one"), rare.alias("other")
    fits = F.expr("""one.leader = other.leader and one.change = other.change and one.label != other.label and (
        (one.unlike and other.unlike and one.rare and other.rare)
        or (one.unlike and not other.unlike and one.known) or (other.unlike and not one.unlike and other.known))""")
    # the first change that similar texts share leaves enough others for the number that they must share
    enough = F.least("one.left", "other.left") >= (F.col("one.v") + F.col("other.w")) / (1 + similarity) - slack
    ends = [F.col("one.text_hash"), F.col("other.text_hash")]
    return one.join(other, fits).where(enough).select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()


def link_texts(documents: DataFrame, sketches: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, label) of every text that shares a key with another one; linked texts have the same label."""
    job = "near-duplicates"
    members = sketches.select("text_hash", F.explode("keys").alias("key")).distinct()
    shared = stored(members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), job)
    members = stored(members.join(shared, "key"), job)
    # one document of each candidate text
    wanted = members.groupBy("text_hash").agg(F.sum("size").alias("meets"))
    first = sketches.groupBy("text_hash").agg(F.min("id").alias("id"))
    wanted = stored(wanted.join(first, "text_hash"), job)
    texts = identified(documents).join(wanted.select("text_hash", "id").hint("shuffle_hash"), ["text_hash", "id"], "left_semi")
    cells = texts.select("text_hash", "text").mapInArrow(_cell_batches, "text_hash long, cells array<int>")
    cells = cells.dropDuplicates(["text_hash"]).select("text_hash", F.array_distinct("cells").alias("cells"))
    cells = stored(cells, job)
    members = stored(members.join(wanted.select("text_hash", "meets"), "text_hash"), job)

    chief = F.max(F.struct("meets", "text_hash")).alias("chief")
    first = stored(members.groupBy("key").agg(chief).select("key", F.col("chief.text_hash").alias("leader")), job)
    led = stored(members.select("key", "text_hash").join(first, "key").where("text_hash != leader"), job)
    pair = [F.col("text_hash").alias("a"), F.col("leader").alias("b")]
    links = stored(similar_pairs(led.select(*pair).distinct(), cells, similarity), job)

    apart = led.join(links, (led.text_hash == links.a) & (led.leader == links.b), "left_anti")
    picked = F.max(F.struct(F.xxhash64("text_hash", "key").alias("draw"), "text_hash")).alias("picked")
    second = stored(apart.groupBy("key").agg(picked).select("key", F.col("picked.text_hash").alias("leader")), job)
    pairs = led.select("key", "text_hash").join(second, "key").where("text_hash != leader").select(*pair).distinct()
    labels = connected(links.union(similar_pairs(pairs, cells, similarity)), job)

    # candidates without a link so far are their own label
    labels = wanted.select("text_hash").join(labels, F.col("text_hash") == F.col("node"), "left")
    labels = stored(labels.select("text_hash", F.coalesce("label", "text_hash").alias("label")), job)
    pairs = stored(pairs_sharing_changes(led, cells, labels, similarity), job)
    late = similar_pairs(pairs, cells, similarity)
    for side in ("a", "b"):
        late = late.join(labels.select(F.col("text_hash").alias(side), F.col("label").alias(f"label_{side}")), side)
    joined = connected(late.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")), job)
    joined = joined.select(F.col("node").alias("label"), F.col("label").alias("joined"))
    return labels.join(joined, "label", "left").select(F.col("text_hash").alias("node"), F.coalesce("joined", "label").alias("label"))


def classify(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """id, text_hash, class_id and class_hash (id and text hash of the class's first document) of every document."""
    job = "near-duplicates"
    sketches = identified(documents).mapInArrow(_sketch_batches, "id long, text_hash long, keys array<long>")
    sketches = stored(sketches, job)
    labels = link_texts(documents, sketches, similarity).select(F.col("node").alias("text_hash"), "label")
    texts = sketches.groupBy("text_hash").agg(F.min("id").alias("id"))
    texts = stored(texts.join(labels, "text_hash", "left").withColumn("label", F.coalesce("label", "text_hash")), job)
    firsts = stored(texts.groupBy("label").agg(F.min(F.struct("id", "text_hash")).alias("first")), job)
    classes = stored(texts.join(firsts, "label").select(
        "text_hash", F.col("first.id").alias("class_id"), F.col("first.text_hash").alias("class_hash")
    ), job)
    return sketches.select("id", "text_hash").join(classes, "text_hash")


def duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every document; documents alone in their class have their own id."""
    return classify(documents, similarity).select(F.col("id").alias("doc_id"), "class_id")


def keep_one_per_class(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with only the first document of each class of near-duplicates."""
    identity, text_hash = fresh_names(documents, "id", "hash")
    kept = classify(documents, similarity).where("id = class_id and text_hash = class_hash")
    kept = kept.select(F.col("id").alias(identity), F.col("text_hash").alias(text_hash)).distinct()
    hashed = F.xxhash64(whole_text())
    named = documents.withColumn(text_hash, hashed).withColumn(identity, F.coalesce(F.col("doc_id").cast("long"), hashed))
    chosen = named.join(kept.hint("shuffle_hash"), [identity, text_hash], "left_semi")
    return chosen.dropDuplicates([identity, text_hash]).select(*documents.columns)
