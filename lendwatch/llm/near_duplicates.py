"""Near-duplicate documents: a Jaccard join on five-word shingles.

Two documents link when their sets of shingles share at least 75 % of their
union; sets of a and b shingles then differ in at most (a + b) / 7 of them.
Parity sketches turn that into an equality join: a sketch has a number of
64-bit words, every shingle is XORed into one of them, and so two sketches
differ in at most as many words as the sets do in shingles. Linked sets must
therefore agree in a word, and one such word is among the (a + b) / 7 + 1
rarest of either, if the words of empty places come after all others.

1. Documents of similar size that share one of these words are paired, unless
   the parities of all their shingles (a bit sketch) differ in too many bits.
   Where a word is very common, the sketches are compared in blocks instead.
2. What is paired or chained forms small clusters, whose texts are compared
   exactly in blocks of bounded size. A block returns the links that connect
   it, not all its pairs.

Documents with the same set count as one until the end, so that copies cost
no comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.llm.frames import connected_components, cut_lineage

WORDS_PER_SHINGLE = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
COUNTERS = 1 << 16
PAIRED_UP_TO = 64
BLOCKS = 16
SETS = pa.schema(
    [("id", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("n_shingles", pa.int64()), ("parities", pa.binary()), ("counter", pa.int64()), ("seen", pa.int64())]
)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all of the input."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None) -> np.ndarray:
    """Hashes of the distinct five-word shingles of a text, in order. A-Z
    count as a-z; a text of fewer words is one shingle, one without none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS_PER_SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * MULTIPLIER + hashed[i : i + len(total)]
    total = np.sort(mixed(total))
    return total[np.append(True, total[1:] != total[:-1])]


def sketch_words(found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The parity-sketch words of a set, hashed with their place; which of them
    stand for empty places; and how many must be shared out, those of empty
    places last, so that any linked set meets one.

    Sizes fall in bands of 4**k to 4**(k+1), each with its own sketch width;
    a set whose larger partners may be in the next band also joins that one."""
    n = len(found)
    partner = 4 * n // 3
    band = (n.bit_length() - 1) // 2
    while 4**band <= partner:
        top = 4 ** (band + 1) - 1
        width = max(32, 2 * (2 * top // 7 + 1))
        place = (found >> np.uint64(20)) % np.uint64(width)
        order = np.argsort(place, kind="stable")
        starts = np.flatnonzero(np.diff(place[order], prepend=np.uint64(width)))
        words, places = np.bitwise_xor.reduceat(found[order], starts), place[order][starts]
        needed = (n + min(partner, top)) // 7 + 1
        if len(words) < needed:
            empty = np.setdiff1d(np.arange(width, dtype=np.uint64), places)
            words, places = np.append(words, np.zeros_like(empty)), np.append(places, empty)
        yield mixed(words + MULTIPLIER * (places * np.uint64(64) + np.uint64(band + 1))), words == 0, needed
        band += 1


def counter(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64)


def parities(found: np.ndarray) -> bytes:
    """A sketch of one to two bits for each shingle, every bit the parity of
    the shingles that fall on it; its length is a power of two."""
    size = max(64, 1 << len(found).bit_length())
    counts = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def parities_differ(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the length
    of the other; never more than the shingles in which the sets differ."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, size), axis=0) for z in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document's set, then one for each counter of sketch
    words that this task has filled."""
    seen = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        ids, rows, met = batch.column(0).to_pylist(), [], [np.empty(0, np.int64)]
        for id_, text in zip(ids, batch.column(1)):
            found = shingles(text.as_py())
            digest = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64)
            rows.append({"id": id_, "set_a": int(digest[0]), "set_b": int(digest[1]), "n_shingles": len(found), "parities": parities(found)})
            if len(found):
                met += [counter(words) for words, _, _ in sketch_words(found)]
        seen += np.bincount(np.concatenate(met), minlength=COUNTERS)
        yield pa.RecordBatch.from_pylist(rows, schema=SETS)
    yield pa.RecordBatch.from_pylist([{"counter": int(i), "seen": int(seen[i])} for i in np.flatnonzero(seen)], schema=SETS)


def share_words(seen: np.ndarray, split_above: int):
    """A function for ``mapInArrow`` that gives each distinct set's rarest
    sketch words as (word, part, set_a, n). Words counted over ``split_above``
    times are dealt into parts from 1 on; part -1 ties a word's parts together."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, tied = set(), set()
        for batch in batches:
            rows = []
            for text in batch.column(0):
                found = shingles(text.as_py())
                name = int(np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64)[0])
                if name in done or not len(found):
                    continue
                done.add(name)
                for all_words, empty, needed in sketch_words(found):
                    often = seen[counter(all_words)]
                    rarest = np.lexsort((all_words, often, empty))[:needed]
                    chosen, hot = all_words[rarest].view(np.int64), often[rarest] > split_above
                    ties = np.array([w for w in chosen[hot].tolist() if (w, name % 64) not in tied], np.int64)
                    tied.update((w, name % 64) for w in ties.tolist())
                    parts = np.append(np.where(hot, 1 + name % 64, 0), np.full(len(ties), -1))
                    rows.append((np.append(chosen, ties), parts, np.full(len(parts), name), np.full(len(parts), len(found))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], names=["word", "part", "set_a", "n"])

    return share


def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets (a, b, chained) from rows sorted by word and part.

    Up to ``PAIRED_UP_TO`` sets of a word are all paired, if their sizes allow
    a link. More of them, or the parts of a split word, are chained."""
    held, goes_on = np.empty((4, 0), np.int64), False
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.hstack([held, [c.to_numpy() for c in batch.columns]])
        if not rows.shape[1]:
            continue
        starts = np.flatnonzero(np.append(True, (np.diff(rows[:2]) != 0).any(axis=0)))
        lengths = np.diff(np.append(starts, rows.shape[1]))
        large = (lengths > PAIRED_UP_TO) | (rows[1, starts] != 0)
        large[0] |= goes_on
        end = rows.shape[1]
        if batch is not None:  # the last word may go on: keep its rows, or the last one of a chain
            goes_on = bool(large[-1])
            end = end if goes_on else starts[-1]
            held = rows[:, end - goes_on :]
        run, chained = (np.repeat(x, lengths)[:end] for x in (np.arange(len(starts)), large))
        found = [np.empty((3, 0), np.int64)]
        for step in range(1, PAIRED_UP_TO):
            same = run[step:] == run[: end - step]
            if not same.any():
                break
            a, b, n, m = rows[2, step:end], rows[2, : end - step], rows[3, step:end], rows[3, : end - step]
            similar = 4 * np.minimum(n, m) >= 3 * np.maximum(n, m)
            kept = same & (a != b) & np.where(chained[step:], step == 1, similar)
            found.append(np.stack([np.minimum(a, b), np.maximum(a, b), chained[step:]])[:, kept])
        a, b, linked = np.unique(np.hstack(found), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(linked.astype(bool))], names=["a", "b", "chained"])


def sketches_allow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs (a, b, size of a, size of b, parities of a, parities of b),
    those whose sketches do not rule out a link."""
    for batch in batches:
        keep = [7 * parities_differ(x, y) <= n + m for n, m, x, y in zip(*(c.to_pylist() for c in batch.columns[2:]))]
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])


def connecting(ids: np.ndarray, near: Iterator[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """Of links between a place and those near it, one for each that merges
    two groups."""
    group, links = np.arange(len(ids)), []
    for i, others in near:
        for g in np.unique(group[others]):
            if g != group[i]:
                links.append((ids[i], ids[others[group[others] == g][0]]))
                group[group == g] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def link_sketches(block: pd.DataFrame) -> pd.DataFrame:
    """Connecting links of one block (id, n, parities) between all sets whose
    sketches and sizes allow one."""
    n, sketches = block["n"].to_numpy(), [np.frombuffer(x, np.uint8) for x in block["parities"]]
    lengths = np.array([len(x) for x in sketches])

    def near() -> Iterator[tuple[int, np.ndarray]]:
        for length in np.unique(lengths):  # similar sizes have sketches of one length or the next
            places = np.flatnonzero((lengths == length) | (lengths == 2 * length))
            folded = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, length), axis=0) for i in places])
            for i, own in zip(places, folded):
                if lengths[i] == length:
                    similar = 4 * np.minimum(n[i], n[places]) >= 3 * np.maximum(n[i], n[places])
                    differ = np.bitwise_count(folded[similar] ^ own).sum(axis=1, dtype=np.int64)
                    yield i, places[similar][7 * differ <= n[places][similar] + n[i]]

    return connecting(block["id"].to_numpy(), near())


def link_texts(block: pd.DataFrame) -> pd.DataFrame:
    """Connecting links of one block (id, text) between all near-duplicates,
    by exact comparison of their sets."""
    sets = [shingles(x) for x in block["text"]]
    sizes = np.array([len(x) for x in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]

    def near() -> Iterator[tuple[int, np.ndarray]]:
        for i, own in enumerate(sets):
            first, last = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
            shared = last - first > 1
            first, count = first[shared], (last - first)[shared]
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owners[at], minlength=len(sets))[:i]
            yield i, np.flatnonzero(100 * common >= 75 * (sizes[:i] + sizes[i] - common))

    return connecting(block["id"].to_numpy(), near())


def link_in_blocks(members: DataFrame, content: DataFrame, link: Callable[[pd.DataFrame], pd.DataFrame], block_size: int, largest: int) -> DataFrame:
    """Links (a, b) that ``link`` finds within clusters (id, cluster), given the
    ``content`` of their members. A large cluster is dealt into blocks, and
    each pair of blocks is one task's work.

    Every member is sent once for each block of its cluster. Blocks therefore
    grow from ``block_size`` to ``largest`` members before a cluster has more
    than ``BLOCKS`` of them."""
    large = cut_lineage(members.groupBy("cluster").count().where(F.col("count") > block_size))
    wanted = F.greatest(F.least(F.ceil(F.col("count") / block_size), F.lit(BLOCKS)), F.ceil(F.col("count") / largest))
    blocks = F.when(F.col("count").isNull(), 1).otherwise(wanted).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    placed = members.join(large, "cluster", "left").select("id", "cluster", blocks.alias("blocks"), own.alias("own"))
    dealt = content.join(placed, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = dealt.select(*content.columns, "cluster", F.least("own", "other").alias("block"), F.greatest("own", "other").alias("beside"))
    return block.groupBy("cluster", "block", "beside").applyInPandas(link, "a long, b long")


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_size: int = 256, split_above: int = 1_000_000
) -> DataFrame:
    """(``id_col``, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Texts that are NULL, empty or blank have no shingles and no
    links. Rows that repeat an id or a text link like any others; a row with
    a NULL id gets the component of equal texts, or NULL if there are none."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    described = cut_lineage(
        texts.mapInArrow(describe_sets, "id long, set_a long, set_b long, n_shingles long, parities binary, counter long, seen long")
    )
    seen = np.zeros(COUNTERS, np.int64)
    for row in described.where("counter is not null").groupBy("counter").agg(F.sum("seen").alias("seen")).collect():
        seen[row["counter"]] = row["seen"]
    documents = described.where("counter is null").select("id", "set_a", "set_b", "n_shingles")
    sketches = described.where("n_shingles > 0").groupBy("set_a").agg(F.first("n_shingles"), F.first("parities"))

    shared = texts.select("text").mapInArrow(share_words(seen, split_above), "word long, part long, set_a long, n long")
    met = shared.repartition("word", "part").sortWithinPartitions("word", "part", "set_a")
    pairs = cut_lineage(met.mapInArrow(meet, "a long, b long, chained boolean").distinct())
    chains = connected_components(pairs.where("chained")).toDF("id", "cluster")
    within = link_in_blocks(chains, sketches.toDF("id", "n", "parities"), link_sketches, block_size, 16 * block_size)
    compared = pairs.where("not chained").join(sketches.toDF("a", "n", "x"), "a").join(sketches.toDF("b", "m", "y"), "b")
    between = compared.select("a", "b", "n", "m", "x", "y").mapInArrow(sketches_allow, "a long, b long")
    candidates = connected_components(within.union(between))

    sets = documents.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first_id"))
    clustered = candidates.join(sets, candidates["node"] == sets["set_a"]).select(F.col("first_id").alias("id"), F.col("component").alias("cluster"))
    components = connected_components(link_in_blocks(cut_lineage(clustered), texts, link_texts, block_size, 4 * block_size))

    resolved = cut_lineage(
        sets.join(components, sets["first_id"] == components["node"], "left").select(
            "set_a", "set_b", F.coalesce("component", "first_id").alias("component_id")
        )
    )
    return documents.join(resolved, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
