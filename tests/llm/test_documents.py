"""Text operators over small invented documents, against brute force."""

import hashlib
import random
import string
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendwatch.llm import exact_dedup, mixing, near_duplicates, quality
from lendwatch.llm.frames import connected_components, short_cuts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"


def documents(spark, rows):
    """Rows of (id, text, source), with a column ``size`` that clashes with a
    name the operators use themselves."""
    return spark.createDataFrame([(i, t, None, s, None, 9) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, one long one, blanks and NULLs."""
    rng = random.Random(4)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))) for _ in range(400)]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for base in out[:12]:
        own = base.split()
        for _ in range(5):
            changed = list(own)
            changed[rng.randrange(len(changed))] = "changed"
            out.append("  ".join(changed))
    long = " ".join(rng.choices(words, k=20_000))
    out += out[:9] + [out[0].upper(), long, long + " more", "", " \n", None, None, "ÄB", "äb"]
    return list(enumerate(out))


def linked_sets(texts):
    sets = {}
    for i, text in texts:
        words = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)).replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return sets


@pytest.mark.parametrize("options", [{}, {"block_size": 8, "split_above": 3}])
def test_near_duplicates_match_brute_force(spark, texts, options, monkeypatch):
    sets = linked_sets(texts)
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    docs = documents(spark, [(i, t, None) for i, t in texts])
    got = near_duplicates.near_duplicate_components(docs, **options).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_near_duplicates_whose_shingles_share_one_place(spark):
    # seven words whose three shingles fall on one of 32 places, and the same with one word more
    places = lambda text: len(set((near_duplicates.shingles(text.encode()) >> np.uint64(20)) % np.uint64(32)))
    longer = (" ".join(f"w{i}x{k}" for k in range(8)) for i in range(100_000))
    text = next(t for t in longer if (places(t.rpartition(" ")[0]), places(t)) == (1, 2))
    docs = documents(spark, [(1, text.rpartition(" ")[0], None), (2, text, None)])
    assert {r["component_id"] for r in near_duplicates.near_duplicate_components(docs).collect()} == {1}


def test_exact_duplicates_match_brute_force(spark, texts):
    lower = {i: (t or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for i, t in texts}
    for r in exact_dedup.exact_duplicates(documents(spark, [(i, t, None) for i, t in texts])).collect():
        same = [i for i, t in lower.items() if t == lower[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert r["text_sha256"] == hashlib.sha256(lower[r["doc_id"]].encode()).hexdigest()


def test_chunks_join_to_the_text_and_realign_after_an_insertion():
    data = random.Random(1).randbytes(200_000)
    first, second = list(exact_dedup.chunks(data)), list(exact_dedup.chunks(b"inserted" + data))
    assert b"".join(first) == data and len(set(first) & set(second)) > 0.9 * len(first)
    assert max(map(len, exact_dedup.chunks(b"a" * 100_000))) <= exact_dedup.LARGEST_CHUNK


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}, 200: 200, 201: 200}


def test_dense_groups_are_reduced_to_fewer_links_than_nodes():
    dense = [{"high": b, "low": a} for first in (0, 100) for a in range(first, first + 60) for b in range(a + 1, first + 60)]
    batch = pa.RecordBatch.from_pylist(dense)
    (links,) = short_cuts(iter([batch.slice(0, 1000), batch.slice(1000), batch.slice(0, 0)]))
    assert sorted(map(tuple, map(dict.values, links.to_pylist()))) == [(b, first) for first in (0, 100) for b in range(first + 1, first + 60)]
    assert list(short_cuts(iter([batch.slice(0, 0)]))) == []


def test_members_of_a_large_cluster_are_sent_a_bounded_number_of_times(spark):
    members = spark.createDataFrame([(i, 1) for i in range(200)] + [(i, 2) for i in range(200, 202)], "id long, cluster long")
    rows_sent = lambda block: pd.DataFrame({"a": [len(block)], "b": [int(block["id"].min() >= 200)]})
    sent = near_duplicates.link_in_blocks(members, members.select("id"), rows_sent, block_size=2, largest=1000).groupBy("b").sum("a")
    assert {r[0]: r[1] for r in sent.collect()} == {0: 200 * near_duplicates.BLOCKS, 1: 2}


def test_mix_meets_targets_with_whole_documents(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["word"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = documents(spark, [*rows, (900, None, "d"), (901, "", "d")])
    mix = mixing.mix_sources(docs, block_rows=32, shard_words=2_000).collect()
    again = mixing.mix_sources(docs.repartition(7), block_rows=32, shard_words=2_000).collect()
    assert sorted(map(repr, mix)) == sorted(map(repr, again)) and len(mix) == 902
    source = {i: s for i, _, s in rows} | {900: "d", 901: "d"}
    sizes, taken, target = {}, {}, {}
    for r in mix:
        assert r["taken"] == r["size"] * len(r["shards"]) <= 3 * r["size"] or not r["size"]
        of = source[r["doc_id"]]
        sizes[of], taken[of], target[of] = r["source_size"], taken.get(of, 0) + r["taken"], r["target"]
    # By name the weights are a 5, b 2, c 1, d 5 and NULL 2; what exceeds three times a size is shared again.
    weights, capped = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        want = {s: 3 * sizes[s] if s in capped else left * w / sum(weights[x] for x in weights if x not in capped) for s, w in weights.items()}
        over = {s for s in want if want[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 60 for s in want)


@pytest.mark.parametrize("shard_words", [1 << 24, 300])
def test_mixed_documents_hold_every_copy(spark, shard_words):
    docs = documents(spark, [(i, "word " * (i % 7), "abc"[i % 10 // 8]) for i in range(200)])
    options = {"block_rows": 32, "shard_words": shard_words}
    want = {r["doc_id"]: len(r["shards"]) for r in mixing.mix_sources(docs, **options).collect() if r["shards"]}
    got = Counter(r["doc_id"] for r in mixing.mixed_documents(docs, **options).collect())
    assert got == want and max(want.values()) > 1


def test_splitting_tree_keeps_every_quota(spark):
    quotas = {"a": 4000, "b": 37, None: 1}
    got = mixing.split_among_shards(spark.createDataFrame(list(quotas.items()), "source string, draws long"), 7, 1).collect()
    for s, n in quotas.items():
        own = sorted((r["shard"], r["first_draw"], r["draws"]) for r in got if r["source"] == s)
        assert sum(d for *_, d in own) == n and [f for _, f, _ in own] == [sum(d for *_, d in own[:i]) for i in range(7)]
    totals = [sum(r["draws"] for r in got if r["shard"] == i) for i in range(7)]
    assert sum(totals) == 4038 and max(totals) - min(totals) <= 3


def test_quality_rules_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    odd = documents(spark, [(10**9, None, None), (10**9 + 1, "", None)]).select(*docs.columns)
    scores = quality.score_quality(docs.union(odd), labels)
    held = scores.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")), F.count("*")).first()
    assert held[0] > 0.95 and held[1] > 50
    assert scores.where("score between 0 and 1").count() == docs.count() + 2


def test_operators_on_an_empty_table(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert quality.score_quality(none, labels).count() == 0


def test_good_documents_are_filtered_by_their_own_text(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    odd = [(-1, None, 0), (-2, "", 0), (-3, "### $$$ ||| " * 50_000, 0), (None, None, 0)]
    docs = docs.selectExpr("doc_id", "text", "n_chars AS words").union(spark.createDataFrame(odd, "doc_id long, text string, words long"))
    good = quality.good_documents(docs, labels)
    assert good.columns == docs.columns
    # Without text there is only one verdict, whatever the id.
    assert good.where("text IS NULL OR text = ''").count() in (0, docs.where("text IS NULL OR text = ''").count())
    unseen = labels.where(quality.is_held_out("doc_id"))
    right = unseen.join(good, "doc_id", "left_semi").where("quality = 1").count() + unseen.join(good, "doc_id", "left_anti").where("quality = 0").count()
    assert right >= 0.95 * unseen.count() > 0
    assert quality.good_documents(docs.limit(0), labels).isEmpty()
