"""Writing token ids in training order.

Documents are encoded, joined by an end mark and cut into sequences of one
length. A keyed Feistel permutation gives every sequence its slot in the
training order: it permutes the next power of four, and walks on from values
beyond the number of sequences until it meets one within. The slot is a
function of the sequence's number and the key alone, so no order is stored
and any slot's place is known without reading: shard ``slot // per_shard``,
record ``slot % per_shard``, all records of the same size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.llm.token_lengths import Encoder
from lendwatch.session import shared_path

ROUNDS = 4


def feistel(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Permute 0 .. count-1 by ``key``; works on any part of the numbers."""
    half = max(1, -(-(max(count, 2) - 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    keys = np.random.Generator(np.random.Philox(key)).integers(0, 2**63, ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> np.uint64(half), out[walking] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        out[walking] = (left << np.uint64(half)) | right
        walking = out >= count
    return out.astype(np.int64)


def cut_sequences(encoder: Encoder, length: int):
    """A function for ``mapInArrow`` from texts to (part, number, tokens): the
    task's sequences in order, the last one filled up with end marks."""
    dtype = np.dtype("<u2" if encoder.size < 1 << 16 else "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = encoder.size
        part, number, held = TaskContext.get().partitionId(), 0, np.empty(0, dtype)

        def records(tokens: np.ndarray) -> pa.RecordBatch:
            rows = [x.tobytes() for x in tokens.reshape(-1, length)]
            numbers = pa.array(np.arange(number, number + len(rows)))
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), part, np.int64)), numbers, pa.array(rows, pa.binary())], names=["part", "number", "tokens"])

        for batch in batches:
            for tokens, bounds in encoder.encode_texts(batch.column(0)):
                held = np.concatenate([held, np.insert(tokens.astype(dtype), bounds[1:][np.diff(bounds) > 0], end)])
                whole = len(held) // length * length
                yield records(held[:whole])
                number, held = number + whole // length, held[whole:]
        if len(held):
            yield records(np.append(held, np.full(length - len(held), end, dtype)))

    return run


def write_training_order(
    docs: DataFrame, folder: str, text_col: str = "text", length: int = 2048, per_shard: int = 1 << 14, key: int = 5, rank_file: str | None = None
) -> DataFrame:
    """(slot, shard, record, tokens) of all sequences, in training order.

    ``tokens`` are little-endian ids of two bytes (four if the vocabulary has
    65,536 or more), ``length`` to a record; the end mark is the id after the
    last of the vocabulary. NULL and empty texts have no tokens. The cut
    sequences are first written to ``folder``, which must not exist: their
    numbers rest on these files, whatever happens to an executor later. Each
    partition of the result is one shard, so that writing it gives one file of
    equal records for each, and reading can resume at any slot."""
    spark = docs.sparkSession
    cut = docs.select(text_col).mapInArrow(cut_sequences(Encoder(rank_file), length), "part long, number long, tokens binary")
    cut.write.option("compression", "zstd").parquet(folder)
    written = spark.read.parquet(folder)
    parts = written.groupBy("part").agg(F.count("*").alias("size"))
    count = written.count()
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = feistel(batch.column(0).to_numpy(), count, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column(1)], names=["slot", "tokens"])

    numbered = written.join(F.broadcast(first), "part")  # one row for each task that read the texts
    placed = numbered.select((F.col("first") + F.col("number")).alias("number"), "tokens").mapInArrow(place, "slot long, tokens binary")
    shards = max(1, -(-count // per_shard))
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    ordered = placed.withColumn("shard", shard).repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
    return ordered.select("slot", "shard", (F.col("slot") % per_shard).cast("int").alias("record"), "tokens")


def write_shards(ordered: DataFrame, folder: str) -> None:
    """Write the result of :func:`write_training_order` as ``folder/shard=N``,
    one uncompressed file for each shard. A record is its tokens and a line
    feed, so record i starts at i times the record's size."""
    records = ordered.select("shard", "slot", F.col("tokens").cast("string")).sortWithinPartitions("shard", "slot").drop("slot")
    records.write.partitionBy("shard").options(compression="none", lineSep="\n").text(folder)


def read_records(file: BinaryIO, first: int, length: int, wide: bool = False) -> Iterator[np.ndarray]:
    """The records of one shard's file from number ``first`` on, without
    reading what comes before: where a training run stopped, it goes on.
    ``wide`` means ids of four bytes."""
    dtype = np.dtype("<u4" if wide else "<u2")
    size = length * dtype.itemsize + 1
    file.seek(first * size)
    while len(record := file.read(size)) == size:
        yield np.frombuffer(record, dtype, length)


def new_folder(docs: DataFrame) -> str:
    """A path in the shared folder that no other run uses."""
    return shared_path(docs.sparkSession, "token_sequences", uuid.uuid4().hex)
