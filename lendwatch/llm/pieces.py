"""SentencePiece encoding and decoding with a byte-pair model.

The frequent words of a corpus are encoded once, as relations: their
substrings of bounded length are joined to the piece table, and the pieces
found are a word's lattice of edges. A fold over the lattice then merges the
best-ranked edge whose two halves stand side by side, until none is left.
Documents are encoded with the resulting dictionary; the rarer words, and
words too long for it, go through the same merges where they stand.

The fold merges by rank, as byte-pair models ask; a Viterbi fold over the same
lattice would maximise a sum of scores, which only unigram models define.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendwatch.llm.frames import cut_lineage

SPACE = "▁"
LONGEST_WORD = 62
DICTIONARY_WORDS = 1 << 18
TEXTS_AT_ONCE = 256


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTable:
    """The pieces of a model: rank by text (0 merges first), id by text."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(text[3:5], 16): i for i, text in enumerate(self.texts) if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.ranks = {self.texts[i]: rank for rank, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)))}
        self.longest = max(map(len, self.ids))
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.raw = [values.get(i, text.encode() if text in self.ids else b"") for i, text in enumerate(self.texts)]

    def merged(self, word: str) -> list[str]:
        """The merges of the lattice fold on one word."""
        if len(word) > LONGEST_WORD:
            return self.merged_by_heap(word)
        parts, none = list(word), len(self.ranks)
        pairs = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = self.ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = self.ranks.get(parts[i] + parts[i + 1], none)
        return parts

    def merged_by_heap(self, word: str) -> list[str]:
        """The same merges in n log n steps, for words of any length."""
        parts: list[str | None] = list(word)
        before, after = [*range(-1, len(parts) - 1)], [*range(1, len(parts) + 1)]
        heap = [(self.ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
        heapify(heap)
        while heap:
            _, i, whole = heappop(heap)
            j = after[i]
            if parts[i] is None or j == len(parts) or parts[i] + parts[j] != whole:
                continue
            parts[i], parts[j], after[i] = whole, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and parts[a] + parts[b] in self.ranks:
                    heappush(heap, (self.ranks[parts[a] + parts[b]], a, parts[a] + parts[b]))
        return [part for part in parts if part is not None]

    def numbered(self, parts: list[str]) -> bytes:
        """Ids of pieces as 32-bit numbers; what is no piece becomes bytes."""
        ids = []
        for part in parts:
            if part in self.ids:
                ids.append(self.ids[part])
            else:
                ids += [self.bytes[b] for b in part.encode()]
        return np.array(ids, np.int32).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids. Control ids have none."""
        return b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


class Dictionary:
    """The ids of words (word, ids). It travels as a small table and only
    becomes a dictionary in the processes that look words up."""

    def __init__(self, table: PieceTable, words: pa.Table):
        self.state = table, words

    def __getstate__(self) -> tuple[PieceTable, pa.Table]:
        return self.state

    def __setstate__(self, state: tuple[PieceTable, pa.Table]) -> None:
        self.table, words = state
        self.ids = dict(zip(words["word"].to_pylist(), words["ids"].to_pylist()))


def numbered_merges(table: PieceTable):
    """A function for ``mapInArrow`` from (word, starts) to (word, ids)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for word, starts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cuts = [i for i in range(len(word) + 1) if starts >> i & 1]
                ids.append(table.numbered([word[a:b] for a, b in zip(cuts, cuts[1:])]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["word", "ids"])

    return run


def words_of(text: str) -> list[str]:
    """Cut a text before each run of spaces; no piece crosses these cuts."""
    return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE)) if text else []


def lattice_merges(words: DataFrame, table: PieceTable) -> DataFrame:
    """(word, starts): where the pieces of each distinct ``word`` begin, as a
    bit for each character. Words may have up to ``LONGEST_WORD`` characters."""
    spark = words.sparkSession
    pieces = spark.createDataFrame([(p, r) for p, r in table.ranks.items() if len(p) > 1], "piece string, rank int")
    start = F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("start")
    edges = words.where(F.length("word") > 1).select("word", start)
    size = F.explode(F.sequence(F.lit(2), F.least(F.lit(table.longest), F.length("word") - F.col("start") + 1))).alias("size")
    edges = edges.select("word", "start", size).withColumn("piece", F.substring("word", F.col("start"), F.col("size")))
    found = edges.join(F.broadcast(pieces), "piece")  # the size of the model, not of the corpus
    bit = lambda place: F.expr(f"shiftleft(1L, cast({place} as int))")
    edge = F.struct("rank", "start", bit("start - 1").alias("first"), bit("start + size - 1").alias("next"))
    lattice = found.groupBy("word").agg(F.array_sort(F.collect_list(edge)).alias("edges"))

    def merge(starts: Column, _: Column) -> Column:
        def joins_two(e: Column) -> Column:
            inner = starts.bitwiseAND(e["next"] - e["first"] * 2)
            whole = starts.bitwiseAND(e["first"].bitwiseOR(e["next"])) == e["first"] + e["next"]
            return whole & (F.bit_count(inner) == 1)

        best = F.get(F.filter("edges", joins_two), 0)
        return F.coalesce(starts - starts.bitwiseAND(best["next"] - best["first"] * 2), starts)

    everywhere = bit("length(word) + 1") - 1
    return lattice.select("word", F.aggregate(F.sequence(F.lit(2), F.length("word")), everywhere, merge).alias("starts"))


def frequent_words(texts: DataFrame, most: int) -> DataFrame:
    """The ``most`` frequent words of a column ``text``, counted over all of it."""
    marked = F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE)))
    words = F.regexp_extract_all(marked, F.lit(f"({SPACE}*[^{SPACE}]+)"), F.lit(1))
    counted = texts.select(F.explode(words).alias("word")).where(F.length("word") <= LONGEST_WORD).groupBy("word").count()
    return counted.orderBy(F.desc("count"), "word").limit(most).select("word")


def encode(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None, dictionary_words: int = DICTIONARY_WORDS
) -> DataFrame:
    """(``id_col``, pieces, n_pieces, restored) for every row of ``docs``.

    ``pieces`` are the ids of the whole text, the same that the model's own
    library gives; none for a NULL or empty text. ``restored`` says whether
    they decode to the text again, which fails only if it holds the model's
    own space mark."""
    table = PieceTable(model_file or default_model())
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    frequent = cut_lineage(frequent_words(texts.select("text"), dictionary_words))
    known = lattice_merges(frequent.repartition("word"), table).mapInArrow(numbered_merges(table), "word string, ids binary")
    shared = docs.sparkSession.sparkContext.broadcast(Dictionary(table, known.toArrow()))  # at most dictionary_words rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = shared.value.table, shared.value.ids
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            texts = batch.column(1).to_pylist()
            ids = [b"".join([known.get(w) or table.numbered(table.merged(w)) for w in words_of(text)]) for text in texts]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            values = np.frombuffer(b"".join(ids), np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))
            restored = [table.decode(np.frombuffer(x, np.int32).tolist()) == text for x, text in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pieces, pa.array(sizes), pa.array(restored)], names=["id", "pieces", "n_pieces", "restored"])

    id_type = texts.schema["id"].dataType.simpleString()
    encoded = texts.mapInArrow(run, f"id {id_type}, pieces array<int>, n_pieces long, restored boolean")
    return encoded.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, pieces_col: str = "pieces", model_file: str | None = None) -> DataFrame:
    """Add ``text``, the text that each row's ids stand for; NULL for NULL."""
    table = PieceTable(model_file or default_model())
    to_text = F.udf(lambda ids: None if ids is None else table.decode(ids), "string", useArrow=True)
    return encoded.withColumn("text", to_text(pieces_col))
