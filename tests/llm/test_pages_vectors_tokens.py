"""Page text, vector search and token operators on small invented input."""

import glob
import os
import random
import time
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendwatch.llm import pieces, secret_scan, token_lengths, token_shards, top_k

TEXTS = ["Hello  world\n next", " lead and trail ", "", None, "tab\there", "日本語 テスト 🙂", "x" * 300, "ab" * 50 + " Straße", "   "]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a/b.txt") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string")


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(700, 6)), 1)
    vectors[300:400] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (800, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (900, [float("nan")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k.exact_top_k(df, F.col("vec_id") % 100 == 0, k=5, shard_rows=150, block_rows=3).collect()}
    whole = np.floor(1024 * vectors)
    want = {}
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want |= {(q, n + 1): (i, int(scores[i])) for n, i in enumerate(order)}
    assert got == want


def test_pieces_equal_the_models_library(spark, docs):
    model = SentencePieceProcessor(model_file=pieces.default_model())
    for words in (0, 1000):
        encoded = pieces.encode(docs, dictionary_words=words)
        got = {r["doc_id"]: r for r in pieces.decode(encoded).collect()}
        for i, text in enumerate(TEXTS):
            assert (got[i]["pieces"], got[i]["text"], got[i]["restored"]) == (model.encode(text or ""), text or "", True)


def test_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 7, 20]
    got = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    for r in got:
        limit = r["n_tokens"]
        assert r["truncated_tokens"] == sum(min(n, limit) for n in lengths) and r["total_tokens"] == sum(lengths)
        assert r["longer_documents"] == sum(n > limit for n in lengths) and r["share_up_to"] == sum(n <= limit for n in lengths) / 5


def test_words_are_merged_once_and_give_the_tokenizers_tokens(monkeypatch):
    encoder, rng = token_lengths.Encoder(), random.Random(1)
    encoding, merged = encoder.encoding(), []

    class Counting:
        def encode_ordinary(self, text):
            merged.append(len(text))
            return encoding.encode_ordinary(text)

    monkeypatch.setattr(token_lengths.Encoder, "encoding", lambda self: Counting())

    def encoded(texts):
        parts = encoder.encode_texts(texts)
        return [tokens[first:last].tolist() for tokens, bounds in parts for first, last in zip(bounds, bounds[1:])]

    signs = [*"ab7é日à!'\n\t\v\r\0", " ", " ", "  ", "'s", "\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u205f", "\u3000", "🙂"]
    texts = [*TEXTS, *("".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(20_000))]
    want = [encoding.encode_ordinary(t or "") for t in texts]
    assert encoded(pa.array(texts)) == want and encoded(pa.array(texts)[3:9]) == want[3:9]
    monkeypatch.setattr(token_lengths, "TEXT_BYTES", 100)
    assert encoded(pa.array(texts[:500])) == want[:500] and encoded(pa.array([], pa.string())) == []

    monkeypatch.undo()
    monkeypatch.setattr(token_lengths.Encoder, "encoding", lambda self: Counting())
    merged.clear()
    assert encoded(pa.array(["some words come again and again" * 50] * 100)) == [encoding.encode_ordinary("some words come again and again" * 50)] * 100
    assert sum(merged) < 100


def test_training_order_is_a_permutation_of_all_tokens(spark, docs, scratch):
    for n in (1, 2, 5, 1000):
        assert sorted(token_shards.feistel(np.arange(n), n, 3)) == list(range(n))
    encoder = token_lengths.Encoder()
    encoding = encoder.encoding()
    rows = token_shards.write_training_order(docs.coalesce(1), f"{scratch}/cut", length=8, per_shard=4).collect()
    assert [r["slot"] for r in rows] == list(range(len(rows))) and all(r["slot"] == 4 * r["shard"] + r["record"] for r in rows)
    order = token_shards.feistel(np.arange(len(rows)), len(rows), 5)
    stream = np.concatenate([np.frombuffer(rows[slot]["tokens"], "<u2") for slot in order]).tolist()
    want = [token for text in TEXTS if text for token in [*encoding.encode_ordinary(text), encoder.size]]
    assert stream[: len(want)] == want and set(stream[len(want) :]) <= {encoder.size}


def test_reading_goes_on_within_a_shard(spark, docs, scratch):
    ordered = token_shards.write_training_order(docs, f"{scratch}/cut", length=8, per_shard=16)
    token_shards.write_shards(ordered, f"{scratch}/shards")
    want = {r["slot"]: np.frombuffer(r["tokens"], "<u2").tolist() for r in ordered.collect()}
    got = {}
    for shard in range(-(-len(want) // 16)):
        (path,) = glob.glob(f"{scratch}/shards/shard={shard}/part-*")
        for first, last in ((0, 5), (5, 16)):  # stop after five records, then go on
            with open(path, "rb") as file:
                got |= {16 * shard + first + i: tokens.tolist() for i, tokens in enumerate(islice(token_shards.read_records(file, first, 8), last - first))}
    assert got == want and len(want) > 16


EXTRA = "row_key long, _row long, size int, word string, id long, hashes string, block int, vector string"


def test_scan_without_labelled_candidates(spark):
    docs = spark.createDataFrame([(1, "a0b1c2d3e4f5a0b1c2d3", None)], "doc_id long, text string, source string")
    for label, found in ((None, False), (False, False), (True, True)):
        findings = docs.withColumn("is_secret", F.lit(label).cast("boolean"))
        assert [r["is_secret"] for r in secret_scan.scan_secrets(docs, findings).collect()] == [found]


def test_forest_tells_credentials_from_check_sums(spark):
    """All values below are random and made up for this test."""
    rng = random.Random(5)
    value = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(i, f'some words token = "{value()}" and more', "app", True) for i in range(60)]
    rows += [(100 + i, f"some words revision {value()} and more", "app", False) for i in range(60)]
    findings = spark.createDataFrame(rows, "doc_id long, text string, source string, is_secret boolean")
    docs = [(1, f'other text, token = "{value()}"', None), (2, f"at revision {value()} it broke", "app"), (3, None, None), (4, "", None)]
    got = secret_scan.scan_secrets(spark.createDataFrame(docs, "doc_id long, text string, source string"), findings).collect()
    assert {r["doc_id"]: r["is_secret"] for r in got} == {1: True, 2: False}
    assert os.environ["TOKENIZER_DIR"]
