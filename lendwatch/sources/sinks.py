"""Table writes that replace a whole table at once.

Spark's file committer already hides task output until the job commits, but
an ``overwrite`` deletes the old table before the new one is written, so a
failure in between leaves the table missing or half written. ``replace_table``
writes the new version to a sibling staging folder first and swaps it in
with file-system renames only after the write job has committed.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def hidden_sibling(path: str, suffix: str) -> str:
    """``<parent>/.<name>.<suffix>``: a sibling that Spark's file listing
    skips (names starting with a dot are hidden)."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.{suffix}"


class InputFile(NamedTuple):
    modified: int
    path: str
    size: int


def input_files(spark: SparkSession, path: str) -> list[InputFile]:
    """The data files under ``path``, oldest first."""
    fs, hpath, _ = file_system(spark, path)
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        if not st.getPath().getName().startswith(("_", ".")):
            found.append(InputFile(st.getModificationTime(), st.getPath().toString(), st.getLen()))
    return sorted(found)


def fingerprint(files: list[InputFile]) -> str:
    """A short hash that changes whenever one of ``files`` does."""
    return hashlib.sha1(repr(files).encode()).hexdigest()[:16]


def recover_table(spark: SparkSession, path: str) -> bool:
    """Put back the version of ``path`` that an interrupted replacement had
    moved aside. True if a table stands at ``path`` afterwards.

    Everything that reads a table before it replaces it must call this first;
    without it a stop between the two renames would look like no table."""
    fs, target, jvm = file_system(spark, path)
    if fs.exists(target):
        return True
    aside = jvm.org.apache.hadoop.fs.Path(hidden_sibling(path, "retired-") + "*")
    found = sorted(fs.globStatus(aside) or [], key=lambda status: status.getModificationTime())
    return bool(found) and bool(fs.rename(found[-1].getPath(), target))


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None,
                  options: dict | None = None) -> None:
    """Write ``df`` as the complete new content of ``path``.

    The rows go to a hidden sibling folder ``.<name>.staging-<id>``; once that job has committed, the
    old folder is renamed aside, the staging folder renamed into place and
    the old folder deleted. Readers never see a mix of versions; after a
    crash ``recover_table`` finds either the old or the new one. A staging
    folder that a crash left behind is ignored. Rerunning on unchanged input gives the same rows."""
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    staging = hidden_sibling(path, f"staging-{token}")
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)

    fs, target, jvm = file_system(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    retired = jvm.org.apache.hadoop.fs.Path(hidden_sibling(path, f"retired-{token}"))
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    had_old = recover_table(spark, path)
    if had_old and not fs.rename(target, retired):
        raise OSError(f"could not move aside {path}")
    if fs.exists(target):
        # Another writer put a table in place meanwhile; renaming now would
        # nest this version inside it.
        if had_old:
            fs.delete(retired, True)
        raise OSError(f"{path} was replaced by another writer during this write")
    if not fs.rename(staged, target):
        if had_old:
            fs.rename(retired, target)
        raise OSError(f"could not move {staging} into place")
    if had_old:
        fs.delete(retired, True)


def write_partitioned(df: DataFrame, path: str, partition_col: str, sort_cols: list[str],
                      fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_col`` with rows sorted inside
    each partition folder, replacing any earlier layout as a whole.

    Rows are range-partitioned on the partition column and the sort columns
    together, so one large month is split over several tasks instead of
    landing in one, and each task writes rows already in sort order, which
    gives files with tight min/max statistics on the sort columns."""
    keys = [F.col(partition_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in sort_cols]
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    replace_table(laid_out, path, fmt=fmt, partition_by=[partition_col])
