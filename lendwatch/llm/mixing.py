"""Mixing sources to target weights, in words and by whole documents.

Every source gets a share of all words by its weight, up to a few times its
own size. Its documents fall into permuted blocks by a hash of their ids, and
the mix passes over a source's blocks in order, as often as its target asks;
in the last block, documents are taken while they fit. What is drawn is thus
an exact number of blocks from each source.

A splitting tree deals the blocks to output shards: it halves the shards
again and again, and draws how many blocks of each source go left from the
multivariate hypergeometric distribution, as if all had been shuffled
together. Only these counts are ever split; documents follow by one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.llm.frames import cut_lineage, unused_name, with_row_keys

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """Add ``target`` to one row for each source (source, source_size).

    Weights go round the sources in code-point order, NULL last. The targets
    share the sum of all sizes by weight; what exceeds ``most`` times a
    source's size is shared again among the others."""
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.partitionBy(F.lit(0)).orderBy("full_at", F.col("source").asc_nulls_last())
    earlier, whole = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array([F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1)
    # full_at: words for each unit of weight at which a source reaches its limit; in that order, the first that can
    # take an equal share of what the earlier ones leave sets the level for all
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = F.first(F.when(F.col("full_at") >= F.col("share"), F.col("share")), ignorenulls=True).over(whole)
    return (
        sources.withColumns({"weight": weight, "limit": F.col("source_size") * float(most)})
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("share", left / weights_left)
        .withColumn("target", F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight")))
        .drop("weight", "limit", "full_at", "share")
    )


def hypergeometric(marked: Column, total: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among the ``marked``
    ones, as the quantile at ``chance``. The sum runs over ten standard
    deviations on both sides of the mean; what lies beyond is lost in rounding."""
    mean = marked * drawn / F.greatest(total, F.lit(1.0))
    spread = F.lit(10.0) + 10 * F.sqrt(mean * (1 - drawn / F.greatest(total, F.lit(1.0))) + 1)
    low = F.floor(F.greatest(F.lit(0.0), drawn + marked - total, mean - spread)).cast("double")
    high = F.floor(F.least(marked, drawn, mean + spread)).cast("double")
    steps = F.sequence(F.lit(0), F.greatest(high - low, F.lit(0.0)).cast("int"))

    def next_odds(odds: Column, x: Column) -> Column:
        return odds * (marked - x) * (drawn - x) / ((x + 1) * F.greatest(total - marked - drawn + x + 1, F.lit(1.0)))

    def state(odds: Column, seen: Column, found: Column) -> Column:
        return F.struct(odds.alias("odds"), seen.alias("seen"), found.alias("found"))

    start = state(F.lit(1.0), F.lit(0.0), F.lit(0.0))
    mass = F.aggregate(steps, start, lambda s, i: state(next_odds(s["odds"], low + i), s["seen"] + s["odds"], s["found"]), lambda s: s["seen"])
    return F.aggregate(
        steps,
        start,
        lambda s, i: state(
            next_odds(s["odds"], low + i), s["seen"] + s["odds"], s["found"] + F.when(s["seen"] + s["odds"] < chance * mass, 1.0).otherwise(0.0)
        ),
        lambda s: F.least(low + s["found"], high),
    )


def split_among_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(shard, source, first_draw, draws) from one row of blocks to draw for
    each source (source, draws): whole numbers that add up to the quotas, and
    shards that differ by no more than one block for each level of the tree."""
    node = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct("source", F.col("draws").cast("double").alias("draws")))).alias("quotas"))
    node = node.select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "quotas")
    for _ in range((shards - 1).bit_length()):
        total = F.aggregate("quotas", F.lit(0.0), lambda s, q: s + q["draws"])
        half = F.floor(F.col("shards") / 2).cast("int")
        node = node.withColumns({"total": total, "half": half}).withColumn("wanted", F.round(F.col("total") * F.col("half") / F.col("shards")))

        def take(state: Column, quota: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), F.col("first"), F.col("shards"), quota["source"]), F.lit(1 << 52)) / float(1 << 52)
            here = F.struct(quota["source"].alias("source"), hypergeometric(quota["draws"], state["total"], state["wanted"], chance).alias("draws"))
            return F.struct(
                (state["total"] - quota["draws"]).alias("total"), (state["wanted"] - here["draws"]).alias("wanted"), F.concat(state["left"], F.array(here)).alias("left")
            )

        nothing = F.filter("quotas", lambda q: F.lit(False))
        left = F.aggregate("quotas", F.struct("total", "wanted", nothing.alias("left")), take, lambda s: s["left"])
        node = node.withColumn("left", left)
        right = F.zip_with("quotas", "left", lambda q, x: F.struct(q["source"].alias("source"), (q["draws"] - x["draws"]).alias("draws")))
        children = F.array(
            F.struct("first", F.col("half").alias("shards"), F.col("left").alias("quotas")),
            F.struct((F.col("first") + F.col("half")).alias("first"), (F.col("shards") - F.col("half")).alias("shards"), right.alias("quotas")),
        )
        node = cut_lineage(node.select(F.inline(F.filter(children, lambda c: c["shards"] > 0))))
    counts = node.select(F.col("first").alias("shard"), F.inline("quotas"))
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("draws").over(before), F.lit(0.0))
    return counts.withColumn("first_draw", first.cast("long")).withColumn("draws", F.col("draws").cast("long"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most: int = 3,
    block_rows: int = 4096,
    shard_words: int = 1 << 24,
    seed: int = 11,
    key_col: str | None = None,
) -> DataFrame:
    """(``id_col``, size, source_size, target, taken, shards) for every row.

    ``size`` counts the words of the whole text, 0 for NULL; ``taken`` is the
    words that the mix takes, the document's size times its copies; ``shards``
    names the output shard of each copy. NULL is a source of its own. Rows
    that repeat an id share a block and are taken equally often, unless
    ``key_col`` names a column that tells all rows apart; it is then returned
    too. The same input and ``seed`` give the same mix on any cluster."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    key, keys = ("key", [F.col(key_col).alias("key")]) if key_col else ("id", [])
    sized = cut_lineage(docs.select(F.col(id_col).alias("id"), *keys, F.col(source_col).cast("string").alias("source"), size.alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    plan = cut_lineage(
        source_targets(sources, weights, most).select(
            F.col("source").alias("of"), "source_size", "target", F.ceil(F.col("n") / block_rows).alias("blocks"), passes.alias("passes"), (F.col("target") - passes * F.col("source_size")).alias("rest")
        )
    )
    placed = sized.join(plan, sized["source"].eqNullSafe(plan["of"])).withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "id", F.when(F.col("id").isNull(), F.col(key))), "blocks"))

    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block = placed.groupBy("source", "block", "blocks", "passes", "rest").agg(F.sum("size").alias("words"))
    room = F.col("rest") - F.coalesce(F.sum("words").over(earlier), F.lit(0))
    block = block.withColumn("room", room).withColumn("draws", F.col("passes") + (F.col("room") > 0).cast("int"))
    block = cut_lineage(block.select("source", "block", "blocks", "draws", F.when((F.col("room") > 0) & (F.col("room") < F.col("words")), F.col("room")).alias("room")))

    cut = block.where("room is not null").select(F.col("source").alias("of"), F.col("block").alias("at"), "room")
    same_block = lambda other: placed["source"].eqNullSafe(other["of"]) & (placed["block"] == other["at"])
    last = placed.join(cut, same_block(cut)).groupBy("source", "room")
    order = F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed + 1), "id").alias("order"), *dict.fromkeys(["id", key]), "size")))
    none = F.filter(order, lambda d: F.lit(False))
    fit = F.aggregate(
        order,
        F.struct(F.col("room").alias("room"), none.alias("taken")),
        lambda s, d: F.when(d["size"] <= s["room"], F.struct((s["room"] - d["size"]).alias("room"), F.concat(s["taken"], F.array(d)).alias("taken"))).otherwise(s),
        lambda s: s["taken"][key],
    )
    fitting = last.agg(fit.alias("ids")).select(F.explode("ids").alias("fits")).distinct()

    total = block.agg(F.sum("draws")).first()[0] or 0
    words = plan.agg(F.sum("target")).first()[0] or 0
    shards = max(1, min(int(total), -(-int(words) // shard_words)))
    dealt = split_among_shards(block.groupBy("source").agg(F.sum("draws").alias("draws")), shards, seed)
    dealt = dealt.where("draws > 0").select("source", "shard", F.explode(F.sequence("first_draw", F.col("first_draw") + F.col("draws") - 1)).alias("draw"))
    drawn = block.where("draws > 0").select("source", "block", F.posexplode(F.sequence(F.lit(0), F.col("draws") - 1)).alias("turn", "_"), "blocks", "room", "draws")
    drawn = drawn.withColumn("draw", F.col("turn") * F.col("blocks") + F.col("block"))
    met = drawn.join(dealt.toDF("of", "shard", "number"), drawn["source"].eqNullSafe(F.col("of")) & (F.col("draw") == F.col("number")))
    turns = F.array_sort(F.collect_list(F.struct("turn", "shard")))["shard"]
    targets = cut_lineage(met.groupBy("source", "block", "room").agg(turns.alias("shards")).select(F.col("source").alias("of"), F.col("block").alias("at"), "shards", F.col("room").isNotNull().alias("cut")))

    joined = placed.drop("of").join(targets, same_block(targets), "left").join(cut_lineage(fitting), F.col(key) == F.col("fits"), "left")
    whole = F.coalesce("shards", F.array().cast("array<int>"))
    taken = F.when(F.col("cut") & F.col("fits").isNull(), F.slice(whole, 1, F.greatest(F.size(whole) - 1, F.lit(0)))).otherwise(whole)
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.size(taken)).alias("taken"), taken.alias("shards"), *(F.col(key).alias(key_col) for _ in keys))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", seed: int = 11, **options) -> DataFrame:
    """The documents that the mix takes, one row for each copy, dealt to the
    output shards and shuffled within them. Columns are those of ``docs``."""
    key, copy, shard = (unused_name(docs, n) for n in ("_row_key", "_copy", "_shard"))
    keyed = with_row_keys(docs, key)
    mix = mix_sources(keyed, id_col=id_col, seed=seed, key_col=key, **options)
    shards = mix.select(key, F.posexplode("shards").alias(copy, shard))
    order = F.xxhash64(F.lit(seed), shard, id_col, copy, F.when(F.col(id_col).isNull(), F.col(key)))
    return keyed.join(shards, key).repartition(shard).sortWithinPartitions(shard, order).select(*[f"`{c}`" for c in docs.columns])
