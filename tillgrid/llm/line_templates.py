"""Line deduplication by log templates, in Spark column expressions only.

Lines are parsed as in a log-template tree of fixed depth: by their number of
tokens, then by their leading tokens. Tokens with digits are variable fields
from the start; tokens are separated by spaces. Below a leaf, a line belongs to the template of another one if
they differ in at most one quarter of the remaining tokens (one contiguous
part of four), which then is a variable field too; lines of fewer than eight tokens must
agree in all of them. A recurring template stays where it first occurs, in the
document of the smallest doc_id, and is dropped everywhere else.

How many documents make a template recurring depends on what they have in common.
Lines that differ in numbers at most recur from two documents on. Lines that differ
in words can be different statements of the same form, and are boilerplate only once
ten documents have them. Lines of one to four tokens match only as a whole, digits
included, and recur from three documents on, as two can share one by chance. Blank lines are layout and stay. Null texts stay null and
texts without recurring lines stay as they are. A document whose lines all
recur keeps its row with an empty text. A document without an id is known by the
hash of its text; repeated rows count as one document and get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.common import fresh_names, stored, whole_text

#: Shorter lines have no variable fields.
MIN_TOKENS = 5
#: Documents that make a line recurring: if all words agree, if it is short, and if words vary.
SAME_WORDS_DOCUMENTS = 2
SHORT_LINE_DOCUMENTS = 3
VARYING_WORDS_DOCUMENTS = 10
MIN_VARIABLE_TOKENS = 8
LEADING_TOKENS = 3
PARTS = 4


def parsed_lines(documents: DataFrame) -> DataFrame:
    """id, text_hash, line number, leaf of the tree and hashes of the line's parts, for all lines but blank ones."""
    text_hash = F.xxhash64(whole_text())
    masked = lambda line: F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", "<*>")
    long = lambda line: F.trim(line).rlike(rf"^(?:[^ ]*+ ){{{MIN_TOKENS - 1}}}")
    tokens = F.transform(
        F.split(whole_text(), "\n"), lambda line: F.split(F.trim(F.when(long(line), masked(line)).otherwise(line)), " ")
    )
    lines = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), text_hash).alias("id"), text_hash.alias("text_hash"),
        F.posexplode(tokens).alias("line", "tokens"),
    )
    parsed = lines.withColumn("size", F.size("tokens")).where((F.col("size") > 1) | F.col("tokens")[0].rlike(r"\S"))
    leaf = F.xxhash64("size", F.slice("tokens", 1, LEADING_TOKENS))
    rest = F.greatest(F.col("size") - LEADING_TOKENS, F.lit(0))
    cut = [LEADING_TOKENS + 1 + F.floor(rest * i / PARTS).cast("int") for i in range(PARTS + 1)]
    parts = [F.xxhash64(F.slice("tokens", cut[i], cut[i + 1] - cut[i])) for i in range(PARTS)]
    return parsed.select(
        "id", "text_hash", "line", leaf.alias("leaf"), F.array(*parts).alias("parts"),
        (F.col("size") >= MIN_VARIABLE_TOKENS).alias("variable"), (F.col("size") < MIN_TOKENS).alias("short"),
    )


def template_keys(leaf: Column, parts: Column, variable: Column, short: Column) -> Column:
    """(template, documents that make it recurring) of the whole line and, where words may vary, without each part."""
    key = lambda needed, *fields: F.struct(F.xxhash64(*fields).alias("template"), needed.alias("needed"))
    whole = key(F.when(short, SHORT_LINE_DOCUMENTS).otherwise(SAME_WORDS_DOCUMENTS), leaf, parts)
    without = [key(F.lit(VARYING_WORDS_DOCUMENTS), leaf, F.lit(i), *(parts[j] for j in range(PARTS) if j != i)) for i in range(PARTS)]
    return F.when(variable, F.array(whole, *without)).otherwise(F.array(whole))


def shared_leaves(lines: DataFrame) -> DataFrame:
    """The leaves with lines of more than one document."""
    found = lines.groupBy("leaf").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return found.where("first < last").select("leaf")


def recurring_templates(lines: DataFrame) -> DataFrame:
    """The templates of ``lines`` that occur in enough documents, and their first document and line."""
    once = lines.groupBy("template", "needed", "id").agg(F.min("line").alias("line"))
    found = once.groupBy("template", "needed").agg(F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("documents"))
    return found.where("documents >= needed").select("template", "first")


def recurring_lines(documents: DataFrame) -> DataFrame:
    """id, text_hash and sorted line numbers to drop, for every document that has any."""
    job = "line-templates"
    lines = stored(parsed_lines(documents), job)
    # most lines are alone in their leaf and need no closer look
    leaves = stored(shared_leaves(lines), job)
    keys = template_keys(F.col("leaf"), F.col("parts"), F.col("variable"), F.col("short"))
    candidates = stored(lines.join(leaves, "leaf").select("id", "text_hash", "line", F.inline(keys)), job)
    templates = stored(recurring_templates(candidates), job)
    later = candidates.join(templates, "template").where("id != first.id or line != first.line")
    return later.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("dropped"))


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with every recurring line removed from ``text`` except its first occurrence.

    A column ``n_chars``, if there is one, is set to the length of the new text.
    """
    identity, text_hash, dropped = fresh_names(documents, "id", "hash", "dropped")
    hashed = F.xxhash64(whole_text())
    found = stored(recurring_lines(documents), "line-templates").select(
        F.col("id").alias(identity), F.col("text_hash").alias(text_hash), F.col("dropped").alias(dropped)
    )
    named = documents.withColumn(text_hash, hashed).withColumn(identity, F.coalesce(F.col("doc_id").cast("long"), hashed))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col(dropped), i))
    joined = named.join(found.hint("shuffle_hash"), [identity, text_hash], "left")
    cleaned = joined.withColumn("text", F.when(F.col(dropped).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(dropped).isNull(), F.col("n_chars")).otherwise(length))
    return cleaned.select(*documents.columns)
