"""Exact duplicates: compare texts by their recipes of shared chunks.

Every text is cut where its own bytes say so (content-defined chunking), so
that equal passages give equal chunks wherever they stand. The chunks of all
texts are reduced to the distinct ones, which proves that no two of them
share an identifier. Two texts are then equal exactly if their ordered lists
of identifiers are, and only those short lists are grouped and joined: a long
text leaves its task once, as chunks, however often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.llm.frames import cut_lineage

SMALLEST_CHUNK, MEAN_CHUNK, LARGEST_CHUNK = 512, 2048, 16384
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(text: bytes) -> Iterator[bytes]:
    """Cut a text after those eight-byte windows whose hash is small."""
    if len(text) <= SMALLEST_CHUNK:
        yield text
        return
    windows = np.ndarray(len(text) - 7, np.dtype("<u8"), text, strides=(1,))
    ends = np.flatnonzero(windows * MULTIPLIER < np.uint64(2**64 // MEAN_CHUNK)) + 8
    start = 0
    while start < len(text):
        i = np.searchsorted(ends, start + SMALLEST_CHUNK)
        end = min(int(ends[i]) if i < len(ends) else len(text), start + LARGEST_CHUNK)
        yield text[start:end]
        start = end


def normalised(text: bytes | None) -> bytes:
    """A-Z in lower case, all else as it is; NULL as the empty text."""
    return (text or b"").lower()


def identifier(chunk: bytes, seed: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)


def distinct_chunks(seed: int):
    """A function for ``mapInArrow`` from texts to each task's distinct chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            found = {identifier(c, seed): c for text in batch.column(0) for c in chunks(normalised(text.as_py()))}
            new = {k: c for k, c in found.items() if k not in seen}
            seen.update(new)
            yield pa.RecordBatch.from_arrays([pa.array([*new], pa.binary()), pa.array([*new.values()], pa.binary())], names=["chunk_id", "chunk"])

    return cut


def recipes(seed: int):
    """A function for ``mapInArrow`` from (id, text) to (id, text_sha256, recipe)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normalised(text.as_py()) for text in batch.column(1)]
            digests = [hashlib.sha256(text).hexdigest() for text in texts]
            lists = [b"".join(identifier(c, seed) for c in chunks(text)) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string()), pa.array(lists, pa.binary())], names=["id", "text_sha256", "recipe"])

    return describe


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal when they are the same but for the case of A-Z; a NULL
    text equals an empty one. Of equal texts the row with the largest id
    stays; rows that repeat that id stay with it, and rows without an id stay
    only where no equal text has one."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    seed = 0
    while True:  # another seed only if two chunks have met on one 128-bit identifier
        found = texts.select("text").mapInArrow(distinct_chunks(seed), "chunk_id binary, chunk binary")
        clashes = found.repartition("chunk_id").distinct().groupBy("chunk_id").count().where("count > 1")
        if clashes.count() == 0:
            break
        seed += 1
    id_type = texts.schema["id"].dataType.simpleString()
    described = cut_lineage(texts.mapInArrow(recipes(seed), f"id {id_type}, text_sha256 string, recipe binary"))
    copies = described.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    marked = described.join(cut_lineage(copies), "recipe", "left")
    alone = F.col("group_size").isNull()
    marked = marked.withColumn("keep_id", F.when(alone, F.col("id")).otherwise(F.col("keep_id")))
    return marked.select(
        F.col("id").alias(id_col),
        "keep_id",
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
