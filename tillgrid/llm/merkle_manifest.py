"""A Merkle tree over a table of documents, with a proof for every row.

The documents of each source form a tree in order of doc_id, and the roots of the
sources, in order of source, form the tree above them. Three neighbours share a
parent: the SHA-256 of their digests. Anyone who holds the one root can check a single
document with the siblings on its way up, without the other documents.

The nodes of a level are taken in aligned blocks of 3**6. A block keeps each of its
levels as one string of hexadecimal digests, so a parent is the hash of a substring of
fixed width, and what stands on both sides of a node within that substring are its
siblings. The blocks' roots are the nodes of the next round, until every tree is one
block. Then the siblings are handed down, from the last round to the documents. A
source may hold any share of the rows: documents are dealt out by range and numbered
within the ranges, and no task holds more than a range or a block.

Null fields have a digest of their own. Documents without a source form a tree, which
comes first; those without an id come first in their tree. Repeated ids are ordered by
digest, so equal rows share a digest, each with its own proof. A table without rows has
no root and returns no row. Other
columns, whatever their names, are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgrid.llm.common import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 3
#: Levels of a block; it has up to FAN ** LEVELS nodes.
LEVELS = 6
DIGEST = 64

JOB = "merkle-manifest"


def digest(value: Column) -> Column:
    """Lower-case hexadecimal SHA-256."""
    return F.sha2(value.cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or a hyphen if it is null."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return digest(F.concat(*written))


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings left and right of each node on its way."""
    return F.aggregate(siblings, leaf, lambda node, pair: digest(F.concat(pair.left, node, pair.right)))


def _parents(level: Column) -> Column:
    """The next level of a block: the digest of every three neighbours."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (FAN * DIGEST)).cast("int"))
    parent = lambda run: digest(F.substring(level, run * (FAN * DIGEST) + 1, F.lit(FAN * DIGEST)))
    return F.array_join(F.transform(runs, parent), "")


def _siblings(level: Column, node: Column) -> Column:
    """What stands left and right of a node (counted from 0) among the three neighbours that share its parent."""
    place = node % FAN
    run = F.substring(level, (node - place) * DIGEST + 1, F.lit(FAN * DIGEST))
    return F.struct(
        F.substring(run, F.lit(1), place * DIGEST).alias("left"),
        F.substring(run, (place + 1) * DIGEST + 1, F.lit(FAN * DIGEST)).alias("right"),
    )


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with the place of each in its ``tree`` by ``order``, from 0, and the number of ``nodes`` of the tree.

    ``order`` must leave no ties. Rows are dealt out by range; each range is numbered on its own, from the sum of those before.
    """
    ranged = stored(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), JOB)
    tree = Window.partitionBy("tree")
    sizes = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("size")).select(
        "tree", "range", F.sum("size").over(tree).alias("nodes"), (F.sum("size").over(tree.orderBy("range")) - F.col("size")).alias("before")
    )
    here = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    placed = ranged.withColumn("here", here).join(sizes, ["tree", "range"])
    return placed.select(*rows.columns, (F.col("before") + F.col("here")).alias("place"), "nodes")


def hashed_blocks(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """One row per tree and aligned block of ``nodes(tree, place, nodes, hash, member)``: tree, block, blocks of the tree, members, levels.

    ``levels`` are strings, first the block's nodes, last its root. A block that is a whole tree ends where one
    node is left; others have all levels. ``members`` belong to the nodes, in their order.
    """
    size = FAN**levels
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / size).alias("block"), F.ceil(F.col("nodes") / size).alias("blocks")).agg(
        F.array_sort(F.collect_list(F.struct("place", "hash", "member"))).alias("inside")
    )
    first = F.array_join(F.transform("inside", lambda node: node.hash), "")

    def add_level(done: Column, _: Column) -> Column:
        last = F.element_at(done, -1)
        goes_on = (F.col("blocks") > 1) | (F.octet_length(last) > DIGEST)
        return F.when(goes_on, F.concat(done, F.array(_parents(last)))).otherwise(done)

    grown = F.aggregate(F.sequence(F.lit(1), F.lit(levels)), F.array(first), add_level)
    members = F.transform("inside", lambda node: node.member)
    return stored(blocks.select("tree", "block", "blocks", members.alias("members"), grown.alias("levels")), JOB)


def grow(nodes: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The blocks of ``nodes``, then the blocks of those blocks' roots, and so on until every tree is one block."""
    size = FAN**levels
    rounds = [hashed_blocks(nodes, levels)]
    while not rounds[-1].where("blocks > 1").isEmpty():
        roots = rounds[-1].select(
            "tree", F.col("block").alias("place"), F.col("blocks").alias("nodes"), F.element_at("levels", -1).alias("hash"), F.col("block").alias("member")
        )
        rounds.append(hashed_blocks(roots, levels))
    return rounds


def hand_down(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The members of the first round's blocks, each with the ``siblings`` on its way up.

    ``above`` has one row per tree with the siblings above its root; its other columns are handed down as they are.
    """
    kept = [c for c in above.columns if c not in ("tree", "siblings")]

    def member(value: Column, place: Column) -> Column:
        below_root = F.slice("levels", F.lit(1), F.size("levels") - 1)
        own = F.transform(below_root, lambda level, height: _siblings(level, F.floor(place / F.pow(F.lit(FAN), height)).cast("int")))
        return F.struct(value.alias("member"), F.concat(own, F.col("siblings")).alias("way"))

    def members(blocks: DataFrame) -> DataFrame:
        return blocks.select("tree", *kept, F.inline(F.transform("members", member))).withColumnRenamed("way", "siblings")

    found = members(rounds[-1].join(above, "tree"))
    for blocks in reversed(rounds[:-1]):
        found = members(blocks.join(found.withColumnRenamed("member", "block"), ["tree", "block"]))
    return found


def prove(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``leaves`` (source, doc_id, leaf and any others) with ``subroot``, the root of the row's source, ``root``, that
    of all sources, and ``siblings``, an array of what stands left and right of each node on the way up to ``root``."""
    # a prefix keeps an empty source apart from none, which comes first
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = leaves.select(
        tree.alias("tree"), F.col("doc_id").alias("id"), F.col("leaf").alias("hash"), F.monotonically_increasing_id().alias("row"),
        F.struct(*leaves.columns).alias("member"),
    )
    documents = grow(numbered(stored(rows, JOB), ["id", "hash", "row"]), levels)
    subroots = documents[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.element_at("levels", -1).alias("hash"))
    sources = grow(numbered(subroots, ["member"]), levels)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    top = sources[-1].select("tree", F.element_at("levels", -1).alias("root"), nothing.alias("siblings"))
    above = hand_down(sources, top).select(F.col("member").alias("tree"), "root", "siblings")
    above = stored(above.join(documents[-1].select("tree", F.element_at("levels", -1).alias("subroot")), "tree"), JOB)
    return hand_down(documents, above).select("member.*", "subroot", "root", "siblings")


def manifest(documents: DataFrame) -> DataFrame:
    """doc_id, source, leaf, subroot, root and siblings of every document."""
    return prove(documents.select("doc_id", "source", leaf_digest(*map(F.col, FIELDS)).alias("leaf")))


def proof_digest(siblings: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(siblings, lambda pair: F.concat(pair.left, pair.right)), ""))
