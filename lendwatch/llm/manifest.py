"""A Merkle manifest of a dataset: proof of what every row held.

The rows of each language are the leaves of one tree, in the order of their
ids, and the roots of these trees are the leaves of a last one. A tree is kept
as an append log: nodes stand in the order in which they are completed, each
right after its last child. Where a node stands follows from the sizes of the
subtrees before it alone, so the siblings that prove a row are found by address.

Builders work on aligned blocks of leaves and each fold their own subtree; the
roots of the blocks are the leaves of the next round. No task holds more than
one block, however many rows a language has.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.llm.frames import beside, cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LAST_TREE = -1  # number of the tree over the roots of all others
BLOCK_LEVELS = 12
LOG = "tree long, size long, height int, number long, position long, digest string"


def digest_of(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row's values, each with its length in bytes before it; NULL
    has none and so differs from every value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def levels(size: int) -> int:
    """Levels above the leaves in a tree of ``size`` leaves."""
    return (size - 1).bit_length()


def address(height: int, number: int, size: int) -> int:
    """Where a node stands in the log of its tree. Before its last leaf L come L
    leaves and L - bits(L) nodes above them; its own line up to it follows."""
    last = min((number + 1) << height, size) - 1
    return 2 * last - last.bit_count() + height


def completed(digests: list[str], first: int, size: int, base: int, top: int) -> Iterator[tuple[int, int, str]]:
    """(height, number, digest) of the nodes over consecutive ones of height
    ``base``, from ``first`` on, up to height ``top`` in the order of completion.
    The last node of a level has a parent of its own if nothing stands beside it."""
    waiting: dict[int, str] = {}
    for number, digest in enumerate(digests, first):
        height = base
        while True:
            yield height, number, digest
            if height == top:
                break
            if number % 2 == 0 and number < (size - 1) >> height:
                waiting[height] = digest
                break
            digest = digest_of(waiting.pop(height), digest) if number % 2 else digest_of(digest)
            height, number = height + 1, number // 2


def builder(base: int, levels_at_once: int):
    """A function for ``applyInArrow`` from the nodes of one block, all of height
    ``base``, to the log of the subtree over them."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        tree, size, first = (rows[c][0].as_py() for c in ("tree", "size", "number"))
        top = min(base + levels_at_once, levels(size))
        done = [node for node in completed(rows["digest"].to_pylist(), first, size, base, top) if node[0] > base or base == 0]
        heights, numbers, digests = zip(*done) if done else ([], [], [])
        columns = [[tree] * len(done), [size] * len(done), heights, numbers, [address(h, i, size) for h, i in zip(heights, numbers)], digests]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["tree", "size", "height", "number", "position", "digest"])

    return build


def append_log(leaves: DataFrame, levels_at_once: int) -> DataFrame:
    """The log of every tree from its leaves (tree, size, number, digest)."""
    largest = leaves.agg(F.max("size")).first()[0] or 1
    nodes, log, base = leaves, None, 0
    while log is None or base < levels(largest):
        block = F.shiftright("number", levels_at_once).alias("block")
        blocks = nodes.select("tree", "size", "number", "digest").groupBy("tree", block)
        built = cut_lineage(blocks.applyInArrow(builder(base, levels_at_once), LOG))
        log, base = built if log is None else log.union(built), base + levels_at_once
        nodes = built.where((F.col("height") == base) & (F.col("size") > F.lit(1 << base)))
    return log


def in_order(rows: DataFrame) -> DataFrame:
    """Number the rows (lang, id, digest, ...) of each language from 0, in the
    order of their ids; NULL comes first, and equal ids are told apart by
    digest. Adds tree, size and number; languages are numbered in their order."""
    order = ["lang", "id", "digest"]
    place = F.monotonically_increasing_id()
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("place", place).withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("lang", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))  # a row or two for each part
    by_lang = Window.partitionBy("lang")
    before = F.coalesce(F.sum("rows").over(by_lang.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("lang", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(by_lang).alias("size"))
    tree = F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy("lang")) - 1
    runs = beside(cut_lineage(runs.withColumn("tree", tree.cast("long")).withColumnsRenamed({"lang": "run_lang", "part": "run_part"})))
    numbered = placed.join(runs, F.col("lang").eqNullSafe(F.col("run_lang")) & (F.col("part") == F.col("run_part")))
    return numbered.withColumn("number", F.col("place") + F.col("shift")).drop("run_lang", "run_part", "part", "place", "shift")


def siblings(number: int, size: int, low: int, high: int) -> Iterator[tuple[int, int | None]]:
    """(side, address) of what stands beside a leaf's line at heights ``low`` to
    ``high``: side 1 if the line comes second. Address None: nothing does."""
    for height in range(low, high):
        own = number >> height
        yield own & 1, address(height, own ^ 1, size) if own ^ 1 <= (size - 1) >> height else None


def climb(digest: str, line: list[tuple[int, str | None]]) -> str:
    """The root that a leaf and the siblings of its line give."""
    for second, other in line:
        digest = digest_of(digest) if other is None else digest_of(other, digest) if second else digest_of(digest, other)
    return digest


def wanted_nodes(batches: Iterator[pa.RecordBatch], levels_at_once: int) -> Iterator[pa.RecordBatch]:
    """(tree, size, trees, block) to (owner, block, tree, position): the nodes
    outside a block that its rows need, which are the same for all of them."""
    for batch in batches:
        out = []
        for tree, size, trees, block in zip(*(c.to_pylist() for c in batch.columns)):
            above = siblings(block << levels_at_once, size, levels_at_once, levels(size))
            out += [(tree, block, tree, at) for _, at in above if at is not None]
            out += [(tree, block, LAST_TREE, at) for _, at in siblings(tree, trees, 0, levels(trees)) if at is not None]
            out += [(tree, block, tree, address(levels(size), 0, size)), (tree, block, LAST_TREE, address(levels(trees), 0, trees))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], names=["owner", "block", "tree", "position"])


def prove(rows: pa.Table, nodes: pa.Table, levels_at_once: int) -> pa.Table:
    """Proofs of the rows of one block from the log's nodes of this block and above it."""
    found = {(tree == LAST_TREE, at): digest for tree, at, digest in zip(*(nodes[c].to_pylist() for c in ("tree", "position", "digest")))}
    tree, size, trees = (rows[c][0].as_py() for c in ("tree", "size", "trees"))
    top = levels(size)
    low = min(levels_at_once, top)

    def looked_up(line: Iterator[tuple[int, int | None]], last: bool) -> list[tuple[int, str | None]]:
        return [(second, None if at is None else found[last, at]) for second, at in line]

    above = looked_up(siblings(rows["number"][0].as_py(), size, low, top), False) + looked_up(siblings(tree, trees, 0, levels(trees)), True)
    subroot, root = found[False, address(top, 0, size)], found[True, address(levels(trees), 0, trees)]
    proofs, folded = [], []
    for number, received in zip(rows["number"].to_pylist(), rows["received"].to_pylist()):
        line = looked_up(siblings(number, size, 0, low), False) + above
        proofs.append(digest_of(*(other for _, other in line if other is not None)))
        folded.append(climb(received, line))
    columns = [rows["id"], rows["digest"], [subroot] * len(rows), [root] * len(rows), proofs, folded, [f == root for f in folded]]
    return pa.Table.from_arrays(
        [c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    )


def verify_rows(docs: DataFrame, received: dict[str, str] | None = None, fields: tuple[str, ...] = FIELDS, levels_at_once: int = BLOCK_LEVELS) -> DataFrame:
    """(first of ``fields``, leaf, subroot, root, proof_sha256, folded_root,
    verified) for every row of ``docs``.

    ``fields`` are the columns for the id, source, language, length and text.
    ``received`` names, for some of them, columns that hold the values found in
    a copy of the dataset; the copy's row is verified if its digest and the
    proof lead to the manifest's root. All values may be NULL; NULL is the
    first language. Rows that are wholly equal have proofs of their own. An
    empty table gives no rows.

    ``levels_at_once`` bounds a builder: it holds 2 ** levels_at_once leaves."""
    received = received or {}
    own = leaf_digest([F.col(c) for c in fields])
    copied = leaf_digest([F.col(received.get(c, c)) for c in fields])
    same = F.lit(True)
    for column, other in received.items():
        same = same & F.col(column).eqNullSafe(F.col(other))
    rows = docs.select(F.col(fields[2]).alias("lang"), F.col(fields[0]).alias("id"), own.alias("digest"), F.when(~same, copied).alias("received"))
    rows = cut_lineage(in_order(rows.withColumn("received", F.coalesce("received", "digest"))))

    log = append_log(rows, levels_at_once)
    roots = cut_lineage(log.where("number = 0 and shiftleft(1L, height) >= size"))
    trees = roots.count()
    last = append_log(roots.select(F.lit(LAST_TREE).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("number"), "digest"), levels_at_once)

    block = F.shiftright("number", levels_at_once)
    rows = rows.drop("lang").withColumns({"trees": F.lit(trees).cast("long"), "block": block})
    blocks = rows.select("tree", "size", "trees", "block").distinct()
    wanted = blocks.mapInArrow(lambda batches: wanted_nodes(batches, levels_at_once), "owner long, block long, tree long, position long")
    above = wanted.join(log.union(last), ["tree", "position"]).select("owner", "block", "tree", "position", "digest")
    of_block = F.expr(f"shiftright(number, {levels_at_once} - height)").alias("block")
    within = log.where(F.col("height") < levels_at_once).select(F.col("tree").alias("owner"), of_block, "tree", "position", "digest")
    id_type = rows.schema["id"].dataType.simpleString()
    proofs = (
        rows.groupBy("tree", "block")
        .cogroup(within.union(above).groupBy("owner", "block"))
        .applyInArrow(lambda a, b: prove(a, b, levels_at_once), f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    )
    return proofs.withColumnRenamed("id", fields[0])
