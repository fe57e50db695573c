"""How the sources of a language differ in the terms they use.

Every term that a language keeps has a share in each source, smoothed so that
absent terms have one too, and in billionths so that all arithmetic is exact.
Sources are compared pair by pair: a source's terms are lists of (term number,
count) sorted by number, and one merge of two lists prices the terms that both
have, that one has, and that neither has, in both directions. A task holds the
lists of a tile of pairs for one block of the vocabulary, so its size depends
neither on the vocabulary nor on how much text the largest source has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.llm.frames import beside, cut_lineage

UNIT = 1_000_000_000
#: Letters: A-Z in lower case, a-z and every byte of other scripts; all else parts terms.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())
COUNTED_AT_ONCE = 1 << 19


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(LETTERS).split()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) to (lang, source, term, n, docs), added up for as
    many texts as fit into memory."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def added_up() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            columns = [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array([*n], pa.string())]
            columns += [pa.array([*n.values()], pa.int64()), pa.array([docs[term] for term in n], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            n, docs = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            found = terms(text.as_py())
            n.update(found)
            docs.update(set(found))
        if sum(len(n) for n, _ in counts.values()) > COUNTED_AT_ONCE:
            yield from added_up()
    yield from added_up()


def vocabulary(texts: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term, number, lang_n, counts) for each term that at least
    ``least_docs`` documents of its language have; ``counts`` holds (source, n)."""
    found = texts.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    by_source = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    kept = cut_lineage(by_term.where(F.col("docs") >= least_docs).drop("docs"))
    return kept.withColumn("number", F.monotonically_increasing_id())


def source_groups(texts: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, place, sources, n_terms, total, lang_total) for every
    source of a language, also without terms. The totals are what a share of
    the source or language is divided by."""
    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_n"))
    sizes = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    n_terms, by_lang = F.coalesce("n_terms", F.lit(0)), Window.partitionBy("lang")
    return cut_lineage(
        groups.select(
            "lang",
            "source",
            (F.row_number().over(by_lang.orderBy("source")) - 1).alias("place"),
            F.count("*").over(by_lang).alias("sources"),
            n_terms.alias("n_terms"),
            (F.coalesce("n", F.lit(0)) + n_terms).alias("total"),
            (F.coalesce("lang_n", F.lit(0)) + n_terms).alias("lang_total"),
        )
    )


def share(n: Column, total: Column) -> Column:
    """1 + floor(UNIT * (n + 1) / total), exact for any long; 1 if ``total`` is 0."""
    return 1 + F.coalesce(F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(UNIT), F.nullif(total, F.lit(0)).cast("decimal(20,0)")), F.lit(0))


def shares(n: np.ndarray, total: int) -> np.ndarray:
    """The same for an array, by long division in three steps of a thousand."""
    whole, rest = np.divmod(n + 1, total)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + step
    return whole + 1


def price(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


TermList = tuple[np.ndarray, np.ndarray, int]  # numbers of terms, their shares, the share of an absent term


def merged_prices(a: TermList, b: TermList) -> tuple[int, int]:
    """What the terms in either list add to the prices of a against b and of b
    against a, beyond what they would as absent ones.

    The shorter list gallops through the longer one: each of its terms is
    searched for from where the last one was found."""
    if len(a[0]) > len(b[0]):
        return merged_prices(b, a)[::-1]
    (terms_a, shares_a, none_a), (terms_b, shares_b, none_b) = a, b
    at = np.searchsorted(terms_b, terms_a)
    both = np.zeros(len(terms_a), bool)
    inside = at < len(terms_b)
    both[inside] = terms_b[at[inside]] == terms_a[inside]
    only_b = np.ones(len(terms_b), bool)
    only_b[at[both]] = False
    p = np.concatenate([shares_a[both], shares_a[~both], np.full(only_b.sum(), none_a)])
    q = np.concatenate([shares_b[at[both]], np.full((~both).sum(), none_b), shares_b[only_b]])
    squares, absent = (p - q) ** 2, (none_a - none_b) ** 2
    return int((squares // q).sum()) - len(p) * int(absent // none_b), int((squares // p).sum()) - len(p) * int(absent // none_a)


def pair_prices(lists: DataFrame, tile: int) -> DataFrame:
    """(lang, place, other, value) summed over all terms that either source has.

    ``lists`` has a row (lang, block, place, sources, number, n) for each term
    of a source, and one with number -1 and the source's total in each block."""
    chunk = F.floor(F.col("place") / tile).cast("int")
    with_chunks = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / tile).cast("int")))
    dealt = lists.withColumn("chunk", chunk).withColumn("against", with_chunks).drop("sources")
    dealt = dealt.withColumns({"low": F.least("chunk", "against"), "high": F.greatest("chunk", "against")}).drop("chunk", "against")

    def merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lang, low, high = key[0].as_py(), key[2].as_py(), key[3].as_py()
        place, number, n = (rows[c].to_numpy() for c in ("place", "number", "n"))
        order = np.lexsort((number, place))
        place, number, n = place[order], number[order], n[order]
        starts = np.flatnonzero(number < 0)
        held = {}
        for start, end in zip(starts, [*starts[1:], len(place)]):
            total = n[start]
            held[int(place[start])] = number[start + 1 : end], shares(n[start + 1 : end], total), shares(np.zeros(1, np.int64), total)[0]
        out = []
        for a, b in combinations(held, 2):
            if (a // tile, b // tile) == (low, high):
                forth, back = merged_prices(held[a], held[b])
                out += [(a, b, forth), (b, a, back)]
        places, others, values = zip(*out) if out else ([], [], [])
        columns = [pa.array([lang] * len(out), pa.string()), pa.array(places, pa.int32()), pa.array(others, pa.int32()), pa.array(values, pa.int64())]
        return pa.Table.from_arrays(columns, names=["lang", "place", "other", "value"])

    parts = dealt.groupBy("lang", "block", "low", "high").applyInArrow(merge, "lang string, place int, other int, value long")
    return parts.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    least_docs: int = 3,
    top_terms: int = 200,
    block_terms: int = 1 << 14,
    tile: int = 16,
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of a language.

    Part ``pair`` has each other source of the language, by how far the source
    is from it: the sum over all kept terms of (p - q)^2 / q, where p and q are
    the term's shares in the two. Part ``term`` has the ``top_terms`` terms
    that set the source apart from its whole language, by the same measure.
    Equal values are ranked by item. NULL texts, languages and sources count
    as empty strings; a language without kept terms has pairs of value 0; an
    empty table gives no rows.

    ``block_terms`` and ``tile`` bound a task: the terms of a block on average,
    and the sources on each side of a tile of pairs."""
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    kept = vocabulary(texts, least_docs)
    groups = source_groups(texts, kept)
    counted = kept.select("lang", "term", "number", "lang_n", F.inline("counts")).join(beside(groups), ["lang", "source"])

    blocks = F.floor(F.col("n_terms") / block_terms) + 1
    own = counted.select("lang", F.pmod(F.xxhash64("number"), blocks).alias("block"), "place", "sources", "number", "n")
    ends = groups.where("n_terms > 0").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "place", "sources", F.lit(-1).cast("long").alias("number"), F.col("total").alias("n"))
    merged = pair_prices(own.union(ends), tile)
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"), F.col("total").alias("other_total"))
    absent = F.col("n_terms") * price(share(F.lit(0), F.col("total")), share(F.lit(0), F.col("other_total")))
    pairs = groups.join(other, "lang").where("place <> other").join(merged, ["lang", "place", "other"], "left")
    pairs = pairs.select("lang", "source", "item", (absent + F.coalesce("value", F.lit(0))).alias("value"))

    p, q = share(F.col("n"), F.col("total")), share(F.col("lang_n"), F.col("lang_total"))
    apart = counted.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    apart = apart.select("lang", "source", "item", price(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [pairs.withColumn("rank", rank), apart.withColumn("rank", rank).where(F.col("rank") <= top_terms)]
    parts = [df.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for name, df in zip(("pair", "term"), parts)]
    return parts[0].union(parts[1])
