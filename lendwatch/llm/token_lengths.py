"""Token counts of a corpus for every context length at once.

Documents are encoded once and counted by their length. From that histogram,
sums over the longer documents give the number of documents that exceed any
limit and the tokens that remain when all are cut there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the byte-pair vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: By byte: white space, and what surely ends no white space in UTF-8.
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
SOLID = ~SPACE & ~np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
#: Bytes of text whose words are looked at together.
TEXT_BYTES = 1 << 25


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder:
    """Encodes with a file of byte-pair ranks. Executors get its content with
    the function that uses it, and build the encoder there."""

    def __init__(self, rank_file: str | None = None):
        with open(rank_file or default_ranks(), "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = len(self.ranks)

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(tokens, bounds) for some texts at a time, in order: text i of them has
        ``tokens[bounds[i]:bounds[i + 1]]``; NULL has none.

        A token never spans the start of white space, so texts are cut there and
        each distinct word, with the white space before it, is merged only once."""
        encoding, sizes = self.encoding(), np.zeros(self.size, np.int64)
        sizes[list(self.ranks.values())] = [len(token) for token in self.ranks]
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + TEXT_BYTES, "right")))
            yield encode_words(encoding, sizes, texts[first:last])
            first = last


def bytes_of(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` and where in them each begins, and the last ends."""
    _, bounds, content = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The opposite of :func:`bytes_of`."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)])


def encode_words(encoding: tiktoken.Encoding, sizes: np.ndarray, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all ``texts`` and their bounds; ``sizes`` has each token's bytes."""
    content, bounds = bytes_of(texts)
    starts = np.zeros(len(content) + 1, bool)
    starts[1:-1] = SPACE[content[1:]] & SOLID[content[:-1]]
    starts[bounds] = True
    starts = np.flatnonzero(starts)
    words = binary_array(content, starts).dictionary_encode()

    # Words that begin with white space and end without can stand in one text; few others exist, at the ends of texts.
    letters, edges = bytes_of(words.dictionary)
    joined = SPACE[letters[edges[:-1]]] & SOLID[letters[edges[1:] - 1]]
    line, edges = bytes_of(words.dictionary.filter(pa.array(joined)))
    tokens = np.array(encoding.encode_ordinary(line.tobytes().decode()), np.uint32)
    edges = np.searchsorted(np.cumsum(sizes[tokens]), edges, "right")
    alone = [encoding.encode_ordinary(w.decode()) for w in words.dictionary.filter(pa.array(~joined)).to_pylist()]
    tokens = np.concatenate([tokens, *(np.array(x, np.uint32) for x in alone)])
    edges = np.concatenate([edges, edges[-1] + np.cumsum([len(x) for x in alone], dtype=np.int64)])

    place = np.where(joined, np.cumsum(joined), joined.sum() + np.cumsum(~joined)) - 1
    found, ends = bytes_of(binary_array(tokens, 4 * edges).take(pa.array(place[words.indices.to_numpy()])))
    return found.view(np.uint32), ends[np.searchsorted(starts, bounds)] // 4


def count_tokens(docs: DataFrame, text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """(n_tokens) for every row of ``docs``; 0 for a NULL or empty text."""
    encoder = Encoder(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, bounds in encoder.encode_texts(batch.column(0)):
                yield pa.RecordBatch.from_pydict({"n_tokens": pa.array(np.diff(bounds), pa.int64())})

    return docs.select(text_col).mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row for each length that occurs: (n_tokens, documents, share_up_to,
    longer_documents, total_tokens, truncated_tokens).

    ``share_up_to`` is the share of documents of at most that length, so that
    the first row to reach q holds the q-quantile. ``truncated_tokens`` is what
    the corpus has if every document is cut to that length; between two rows it
    grows by ``longer_documents`` for each token. An empty table has no rows."""
    counted = lengths.groupBy(F.col(length_col).alias("n_tokens")).agg(F.count("*").alias("documents"))
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shorter = Window.partitionBy(F.lit(0)).orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to, tokens_up_to = F.sum("documents").over(shorter), F.sum(F.col("n_tokens") * F.col("documents")).over(shorter)
    total = F.sum("documents").over(everything)
    return counted.select(
        "n_tokens",
        "documents",
        (up_to / total).alias("share_up_to"),
        (total - up_to).alias("longer_documents"),
        F.sum(F.col("n_tokens") * F.col("documents")).over(everything).alias("total_tokens"),
        (tokens_up_to + F.col("n_tokens") * (total - up_to)).alias("truncated_tokens"),
    )
