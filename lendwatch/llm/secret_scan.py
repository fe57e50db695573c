"""Scanning texts for credentials, with false positives removed by a forest.

Any long run of key-like characters is a candidate. A random forest, trained
on findings that people have labelled, tells credentials from long words,
check sums and numbers: by length, by how the kinds of characters alternate,
by how much of the run is made of dictionary words, by the path of the
document and by the neighbouring words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.llm.frames import cut_lineage
from lendwatch.llm.token_lengths import Encoder

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}={0,2}")
WORD = re.compile(r"[^\W_]+|[=:]")
NEIGHBOUR_SLOTS, PATH_SLOTS = 128, 32
FINDINGS = 50_000


def dictionary(rank_file: str | None = None, shortest: int = 4) -> frozenset[str]:
    """Words and word parts of a public vocabulary: its tokens of ``shortest``
    letters or more, in lower case."""
    tokens = (token.decode("utf-8", "ignore").strip().lower() for token in Encoder(rank_file).ranks)
    return frozenset(t for t in tokens if len(t) >= shortest and t.isalpha())


def coverage(run: str, words: frozenset[str], longest: int = 12) -> float:
    """Share of ``run`` covered by dictionary words, the longest first from the left."""
    run, i, covered = run.lower(), 0, 0
    while i < len(run):
        size = next((n for n in range(min(longest, len(run) - i), 3, -1) if run[i : i + n] in words), 0)
        covered += size
        i += size or 1
    return covered / len(run)


def kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def features(text: str, start: int, end: int, path: str | None, words: frozenset[str]) -> list[float]:
    run = text[start:end]
    kinds = [kind(c) for c in run]
    turns = sum(a != b for a, b in zip(kinds, kinds[1:])) / len(kinds)
    values = [float(len(run)), turns, kinds.count(2) / len(kinds), kinds.count(1) / len(kinds), len(set(run)) / len(run), coverage(run, words)]
    neighbours, places = [0.0] * NEIGHBOUR_SLOTS, [0.0] * PATH_SLOTS
    before, after = WORD.findall(text, max(0, start - 40), start)[-3:], WORD.findall(text, end, end + 40)[:1]
    for side, found in (("before ", before), ("after ", after)):
        for word in found:
            neighbours[xxhash.xxh3_64_intdigest(side + word.lower()) % NEIGHBOUR_SLOTS] = 1.0
    for step in re.split(r"[/\\.]", path or ""):
        if step:
            places[xxhash.xxh3_64_intdigest(step.lower()) % PATH_SLOTS] = 1.0
    return values + neighbours + places


def candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str, words: frozenset[str]) -> DataFrame:
    """(``id_col``, start, length, fingerprint, features) of every candidate in
    the whole texts. ``start`` counts characters from 0."""
    shared = docs.sparkSession.sparkContext.broadcast(words)  # as large as the vocabulary

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, text, path in zip(batch.column(0), batch.column(1), batch.column(2)):
                text = text.as_py() or ""
                for m in CANDIDATE.finditer(text):
                    rows.append((id_.as_py(), m.start(), len(m[0]), xxhash.xxh3_64_hexdigest(m[0]), features(text, *m.span(), path.as_py(), shared.value)))
            columns = zip(*rows) if rows else [[]] * 5
            types = [batch.column(0).type, pa.int32(), pa.int32(), pa.string(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "start", "length", "fingerprint", "features"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(path_col).cast("string").alias("path"))
    kind_of_id = chosen.schema["id"].dataType.simpleString()
    found = chosen.mapInArrow(find, f"id {kind_of_id}, start int, length int, fingerprint string, features array<double>")
    return found.withColumnRenamed("id", id_col)


def fit_filter(findings: DataFrame, label: Column, most: int = FINDINGS, seed: int = 3) -> RandomForestClassificationModel | float:
    """Train on candidates with a boolean ``label``; at most ``most`` of them,
    the first in the order of a hash. NULL labels are left out. Without both
    labels there is nothing to learn: the answer is then always that of the
    only label, or 0 without any."""
    labelled = findings.select(array_to_vector("features").alias("features"), label.cast("double").alias("label"), F.xxhash64("fingerprint", "start").alias("order"))
    sample = cut_lineage(labelled.where("label is not null").orderBy("order").limit(most))
    known = [r[0] for r in sample.select("label").distinct().collect()]
    if len(known) < 2:
        return known[0] if known else 0.0
    return RandomForestClassifier(numTrees=30, maxDepth=8, seed=seed).fit(sample)


def scan_secrets(
    docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source", rank_file: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """(``id_col``, start, length, fingerprint, probability, is_secret) for
    every candidate in ``docs``.

    ``findings`` are labelled texts with the columns of ``docs`` and a boolean
    ``is_secret`` that holds for all candidates of a row. A document without
    candidates, such as a NULL or empty one, has no rows. Findings of one kind
    only, or none, give every candidate the same verdict. The fingerprint is
    a hash, so that a report can group findings without repeating them."""
    words = dictionary(rank_file)
    marked = findings.select(F.struct(id_col, "is_secret").alias("key"), text_col, path_col)
    known = candidates(marked, "key", text_col, path_col, words)
    model = fit_filter(known, F.col("key.is_secret"))
    found = candidates(docs, id_col, text_col, path_col, words).withColumn("vector", array_to_vector("features"))
    if isinstance(model, float):
        scored, probability = found, F.lit(model)
    else:
        scored, probability = model.setFeaturesCol("vector").transform(found), F.get(vector_to_array("probability"), 1)
    return scored.select(id_col, "start", "length", "fingerprint", probability.alias("probability"), (probability >= threshold).alias("is_secret"))
