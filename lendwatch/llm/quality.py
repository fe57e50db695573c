"""A quality classifier made of a few readable rules.

A small forest is grown on statistics of labelled texts. Every path from a
root to a node is a conjunction of thresholds, hence a yes-or-no rule; a
logistic regression with an absolute penalty gives most rules the weight
zero. The rest becomes one Spark expression, so that scoring a corpus needs
no model on the executors and no Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.llm.frames import cut_lineage

Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold
LABELLED_ROWS = 50_000


def text_parts(text: Column) -> Column:
    """What several statistics of a text share: its size, words and filled lines."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(
        F.length(text).alias("size"),
        F.regexp_count(text, F.lit(r"\S+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(line) > 0).alias("lines"),
    )


def text_statistics(text: Column, parts: Column | None = None) -> dict[str, Column]:
    """Statistics of a whole text, each a share or a mean; all are 0 for a
    NULL or empty text. ``parts`` are the text's parts, if they are at hand."""
    parts = text_parts(text) if parts is None else parts
    text = F.coalesce(text, F.lit(""))
    size, words, lines = parts["size"], parts["words"], parts["lines"]

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    return {
        "log_words": F.log1p(words.cast("double")),
        "word_length": share(size, words),
        "upper": share(F.regexp_count(text, F.lit(r"\p{Lu}")), size),
        "symbols": share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]")), size),
        "digits": share(F.regexp_count(text, F.lit(r"[0-9]")), size),
        "sentence_ends": share(F.regexp_count(text, F.lit(r"[.!?](?=\s|$)")), words),
        "repeated_lines": share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)),
        "repeated_words": share(F.regexp_count(text, F.lit(r"(?<!\S)(\S+)(?= \1(?!\S))")), words),
        "line_words": share(words, F.size(lines)),
    }


@dataclass
class RuleEnsemble:
    """Weighted rules over named statistics, with the weight of no rule."""

    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self, statistic: Callable[[str], Column] = F.col) -> Column:
        """Probability of label 1 as an expression over the statistics."""
        total = reduce(lambda x, rule: x + F.when(holds(rule[0], statistic), rule[1]).otherwise(0.0), self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(conditions: tuple[Condition, ...], statistic: Callable[[str], Column] = F.col) -> Column:
    tests = [statistic(name) <= at if sign == "<=" else statistic(name) > at for name, sign, at in conditions]
    return reduce(Column.__and__, tests)


def tree_rules(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """The distinct rules in a forest's description: one for each branch, with
    only the tightest threshold of a statistic on each side."""
    rules, path = {}, []
    for indent, feature, sign, at in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", description, re.M):
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), names[int(feature)], sign, float(at))]
        tightest: dict[tuple[str, str], float] = {}
        for _, name, side, value in path:
            closer = min if side == "<=" else max
            tightest[name, side] = closer(value, tightest.get((name, side), value))
        rules[tuple(sorted((*key, value) for key, value in tightest.items()))] = None
    return list(rules)


def fit_rules(
    labelled: DataFrame, statistics: list[str], label_col: str, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7
) -> RuleEnsemble:
    """Learn an ensemble from rows that hold ``statistics`` and a 0/1 label.

    Rows with a NULL label are left out. With one label only, or no rows, the
    ensemble has no rules and always answers with the label's share."""
    labelled = cut_lineage(labelled.where(F.col(label_col).isNotNull()).select(*statistics, F.col(label_col).cast("double").alias("label")))
    rows, share = labelled.agg(F.count("*"), F.avg("label")).first()
    if not rows or share in (0.0, 1.0):
        return RuleEnsemble({0.0: -20.0, 1.0: 20.0}.get(share, 0.0), [])
    vectors = VectorAssembler(inputCols=statistics, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, maxBins=64).fit(vectors)
    rules = tree_rules(forest.toDebugString, statistics)
    if not rules:
        return RuleEnsemble(0.0, [])
    matrix = labelled.select("label", array_to_vector(F.array([holds(rule).cast("double") for rule in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False).fit(cut_lineage(matrix))
    weights = [(rule, float(weight)) for rule, weight in zip(rules, lasso.coefficients.toArray()) if weight]
    return RuleEnsemble(float(lasso.intercept), weights)


def is_held_out(id_col: str) -> Column:
    """Whether an id is kept from training: its CRC-32 leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", threshold: float = 0.7, labelled_rows: int = LABELLED_ROWS, key_col: str | None = None
) -> DataFrame:
    """(``id_col``, held_out, score, predicted) for every row of ``docs``, and
    its ``key_col`` if one is given.

    Only the text is scored. A quarter of the ids, those whose CRC-32 leaves 2
    when divided by 4, is held out of training; of the other labelled rows, at
    most ``labelled_rows`` are used, the first in the order of a hash of their
    ids. Empty and NULL texts get a score too; a row without an id is not
    held out and takes no part in training."""
    held_out = is_held_out(id_col)
    statistics, keys = text_statistics(F.col(text_col)), [key_col] if key_col else []
    measured = cut_lineage(docs.select(F.col(id_col), held_out.alias("held_out"), *(c.alias(n) for n, c in statistics.items()), *keys))
    names = list(statistics)
    known = measured.where(~F.col("held_out")).join(labels.select(id_col, F.col(label_col).alias("label")), id_col)
    sample = known.orderBy(F.xxhash64(id_col), *names).limit(labelled_rows)
    score = fit_rules(sample, names, "label").score()
    return measured.select(id_col, "held_out", score.alias("score"), *keys).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", threshold: float = 0.7, labelled_rows: int = LABELLED_ROWS
) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``.

    The rules become a filter on the scan, so that no text is moved or stored
    and rows need no key. They are learnt as in :func:`score_quality`; the
    sample is drawn from the labels, so that only its few ids are sent to the
    documents. Every row is judged by its own text, whatever its id."""
    usable = labels.where(~is_held_out(id_col) & F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
    sample = F.broadcast(usable.orderBy(F.xxhash64(id_col), "label").limit(labelled_rows))
    statistics = text_statistics(F.col(text_col))
    known = docs.select(id_col, text_col).join(sample, id_col).select(*(c.alias(n) for n, c in statistics.items()), "label")
    rules = fit_rules(known, list(statistics), "label")
    # Arrays of one element, so that whatever several statistics or rules read is computed once for a text.
    measured = F.transform(F.array(text_parts(F.col(text_col))), lambda p: F.struct(*(c.alias(n) for n, c in text_statistics(F.col(text_col), p).items())))
    score = F.transform(measured, lambda s: rules.score(lambda name: s[name]))[0]
    return docs.where(score >= threshold)
