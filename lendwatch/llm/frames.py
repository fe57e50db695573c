"""Shared steps of the text operators: lineage cuts, row keys and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.session import ensure_checkpoint_dir, shared_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder, so
    that a lost executor costs neither the result nor a recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


ROWS_TO_BROADCAST = 100_000


def beside(small: DataFrame) -> DataFrame:
    """Mark ``small``, which must be stored already, for sending to every
    executor if it has few rows; else Spark shuffles it like any other."""
    return F.broadcast(small) if small.count() <= ROWS_TO_BROADCAST else small


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to clash with no column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


ROWS_PER_FILE = 1 << 40


def with_row_keys(docs: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a long that names each row and stays the same however often
    ``docs`` is read, whatever ids the rows have. ``name`` must be unused.

    Rows of Parquet files are named by file and by place in it, which costs no
    storage; others are stored together with their keys."""
    plan = docs._jdf.queryExecution().analyzed().toString().strip()
    if not (plan.startswith("Relation ") and plan.endswith(" parquet")):
        return cut_lineage(docs.withColumn(name, F.monotonically_increasing_id()))
    file, row, first = (unused_name(docs, n) for n in ("_file", "_row", "_first"))
    placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    files = sorted(r[0] for r in placed.select(file).distinct().collect())
    numbers = docs.sparkSession.createDataFrame([(f, i * ROWS_PER_FILE) for i, f in enumerate(files)], f"{file} string, {first} long")
    return placed.join(F.broadcast(numbers), file).select(*[f"`{c}`" for c in docs.columns], (F.col(first) + F.col(row)).alias(name))


LINKS_PER_TASK = 250_000


def stored(links: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write ``links`` as a table in ``folder`` and count them; later steps read
    them in as few tasks as their number asks, since a graph shrinks from round
    to round.

    A table tells Spark its true size. A checkpoint keeps the size that was
    estimated for its plan; joins multiply such estimates, so over many rounds
    the number itself outgrows the driver's memory."""
    path = f"{folder}/{uuid.uuid4().hex}"
    links.write.parquet(path)
    links = links.sparkSession.read.schema(links.schema).parquet(path)
    count = links.count()
    return links.coalesce(1 + count // LINKS_PER_TASK), count


def short_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (high, low) from each node of a task's links to the smallest node
    that they connect it with: fewer links than nodes, for the same groups."""
    above: dict = {}

    def smallest(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            low, high = sorted((smallest(a), smallest(b)))
            above[high] = low
    found = [{"high": node, "low": smallest(node)} for node in above]
    if found:
        yield pa.RecordBatch.from_pylist([link for link in found if link["high"] != link["low"]], schema=batch.schema)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links``, whose first two columns
    are the linked nodes; a component is named by its smallest node.

    Every round points each node to its smallest neighbour and each
    neighbour's link to that neighbour's own target, until only stars are
    left. Before the first round, each task replaces its links by as few as
    connect the same nodes, so that dense groups cost little more than sparse
    ones. The rounds grow with the logarithm of the longest chain, and no
    step gathers a component in one place. Links to oneself and links with
    a NULL end are ignored."""
    spark = links.sparkSession
    folder = shared_path(spark, "components", uuid.uuid4().hex)
    try:
        return cut_lineage(joined_stars(links, folder))
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def joined_stars(links: DataFrame, folder: str) -> DataFrame:
    """The rounds of ``connected_components``; their tables stand in ``folder``."""
    a, b = links.columns[:2]
    ordered = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links, _ = stored(ordered.distinct(), folder)
    schema = links.schema
    links, n_links = stored(links.mapInArrow(short_cuts, schema).distinct(), folder)
    while True:
        target, n_nodes = stored(links.groupBy("high").agg(F.min("low").alias("target")), folder)
        above = target.select(F.col("high").alias("low"), F.col("target").alias("next"))
        if n_links == n_nodes and target.join(above, target["target"] == above["low"], "left_semi").isEmpty():
            return target.select(F.col("high").alias("node"), F.col("target").alias("component")).union(
                target.select("target", "target").distinct()
            )
        jumped = links.join(above, "low", "left").select("high", F.coalesce("next", "low").alias("low"))
        beside = links.join(target, "high").where(F.col("low") != F.col("target"))
        moved = beside.select(F.greatest("low", "target").alias("high"), F.least("low", "target").alias("low"))
        stars = target.select("high", F.col("target").alias("low"))
        links, n_links = stored(jumped.union(moved).union(stars).distinct(), folder)
