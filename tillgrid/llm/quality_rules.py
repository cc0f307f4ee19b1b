"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root becomes a
conjunction of threshold tests. A lasso-penalised logistic regression weighs
the rules and sets most weights to zero. The rules that remain are compiled
into one Spark column expression, so scoring is a projection over the table.

Inputs of a score are statistics of the text alone. Null texts count as empty
and are scored like any other. Repeated rows get repeated results.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgrid.llm.common import fresh_names, stored, whole_text

#: Labelled documents used for fitting, at most about this many.
FIT_ROWS = 20_000
#: Tasks for each pass of a fit over these few, short rows.
FIT_TASKS = 4

STATISTICS = ("log_chars", "word_length", "distinct_words", "distinct_lines", "capitals", "digits", "signs")


def text_statistics(text: Column, words: Column) -> dict[str, Column]:
    """Statistics of a text column; ``words`` is the text split at white space."""
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / chars
    lines = F.split(text, "\n")
    return {
        "log_chars": F.log1p(F.length(text)),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "capitals": share(r"\p{Lu}+"),
        "digits": share(r"[0-9]+"),
        "signs": share(r"[^\p{L}\p{N}\s]+"),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of tests (statistic, is above, threshold) and its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, statistics: Column) -> Column:
        result = F.lit(True)
        for name, above, threshold in self.tests:
            value = statistics[name]
            result = result & (value > threshold if above else value <= threshold)
        return result


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of good quality, from a struct of statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(statistics), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_paths(description: str, names: tuple[str, ...]) -> list[tuple[tuple[str, bool, float], ...]]:
    """Every path of a forest, from the text form of its trees; repeated tests of one path are merged."""
    found, path = {}, []
    for line in description.splitlines():
        test = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line)
        if not test:
            continue
        depth = len(test[1])
        path = [step for step in path if step[0] < depth] + [(depth, names[int(test[2])], test[3] == ">", float(test[4]))]
        tightest: dict[tuple[str, bool], float] = {}
        for _, name, above, threshold in path:
            known = tightest.get((name, above), threshold)
            tightest[name, above] = max(known, threshold) if above else min(known, threshold)
        found[tuple(sorted((name, above, threshold) for (name, above), threshold in tightest.items()))] = None
    return list(found)


def fit_rules(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.0005, seed: int = 7) -> RuleEnsemble:
    """Rules fitted on ``examples``, a stored table with a struct ``statistics`` and a 0/1 ``label``.

    Without examples, every document is good.
    """
    if examples.isEmpty():
        return RuleEnsemble((), 8.0)
    table = examples.select("label", "statistics.*")
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(table)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    paths = tree_paths(forest.toDebugString, STATISTICS)
    if not paths:  # one class only, or nothing to tell the classes apart
        share = examples.agg(F.avg("label")).first()[0]
        return RuleEnsemble((), 8.0 if share is None or share > 0.5 else -8.0)
    rules = [Rule(path) for path in paths]
    held = examples.select("label", *(r.holds(F.col("statistics")).cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    weighted = (Rule(r.tests, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w)
    return RuleEnsemble(tuple(weighted), float(lasso.intercept))


def with_statistics(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` with a struct column ``name`` of their text statistics.

    The struct passes through a one-row ``explode``, which later filters cannot cross.
    Otherwise a filter on the score would work out the statistics anew for every test of a rule.
    """
    words, values = fresh_names(documents, "words", "values")
    split = documents.withColumn(words, F.split(whole_text(), r"\s+"))
    statistics = text_statistics(whole_text(), F.col(words))
    split = split.withColumn(values, F.struct(*(value.cast("double").alias(k) for k, value in statistics.items())))
    return split.select(*documents.columns, F.explode(F.array(values)).alias(name))


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learnt from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> RuleEnsemble:
    """Rules learnt from the labels outside the held-out fifth.

    With more than ``rows`` such labels, a fixed pseudo-random choice of about
    that many is used; a document labelled more than once counts once, as good
    if any of its labels says so.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id")))
    total = usable.count()
    if total > rows:
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * rows / total))
    usable = usable.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    chosen = documents.select("doc_id", "text").join(F.broadcast(usable), "doc_id")  # at most about ``rows`` rows
    examples = stored(with_statistics(chosen, "statistics").select("label", "statistics"), "quality-examples")
    return fit_rules(examples.coalesce(FIT_TASKS))


def score_quality(documents: DataFrame, rules: RuleEnsemble, name: str = "score") -> DataFrame:
    """``documents`` with their quality score between 0 and 1 in column ``name``."""
    (statistics,) = fresh_names(documents, "statistics")
    scored = with_statistics(documents, statistics)
    return scored.withColumn(name, rules.score(F.col(statistics))).drop(statistics)


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 at ``threshold`` or above) of every document."""
    scored = score_quality(documents.select("doc_id", "text"), train(documents, labels))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_good(documents: DataFrame, rules: RuleEnsemble, threshold: float = 0.3) -> DataFrame:
    """The documents scored at ``threshold`` or above, with their own columns only."""
    (score,) = fresh_names(documents, "score")
    return score_quality(documents, rules, score).where(F.col(score) >= threshold).drop(score)
