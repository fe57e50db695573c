"""Source divergence, Merkle manifest and quality rules against plain versions."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from lendwatch.llm import divergence, manifest, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, number int, size string, place string"


@pytest.fixture(scope="module")
def rows():
    """Invented rows: hot source, NULLs, repeated ids and rows, a long text, and
    columns whose names the operators use themselves."""
    rng = random.Random(8)
    words = ["the", "and", "Über", "naïve", "日本", "x1y", "don't"] + ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(60)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(words).upper() if rng.random() < 0.1 else rng.choice(words) for _ in range(n))
    out = [(i, text(rng.randint(0, 40)), rng.choice(["en", "en", "de", "fr", None]), rng.choice(["a", "a", "b", "é", "c", None]), i) for i in range(300)]
    out += [(300, text(20_000), "en", "a", None), (301, None, "en", "b", 4), (302, "", "xx", "only", 4), (303, "lone words", "yy", "p", 1), (304, "other", "yy", "q", 1)]
    out += [out[5], out[5], (7, "same id", "en", "a", 3), (None, "no id", "en", "a", 3), (None, None, None, None, None)]
    return [(*r, 9, "s", "p") for r in out]


def plain_divergence(rows, least_docs):
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for _, text, lang, source, *_ in rows]
    docs, counts = Counter(), defaultdict(Counter)
    for lang, source, found in texts:
        docs.update((lang, t) for t in set(found))
        counts[lang, source].update(found)
        counts[lang, None].update(found)
    out = set()
    for lang in {t[0] for t in texts}:
        kept = [t for (of, t), n in docs.items() if of == lang and n >= least_docs]
        share = {}
        for source in [s for of, s in counts if of == lang]:
            n = {t: counts[lang, source][t] for t in kept}
            share[source] = {t: 1 + 1_000_000_000 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}
        price = lambda p, q: (p - q) ** 2 // q
        for a in share.keys() - {None}:
            pairs = [(-sum(price(share[a][t], share[b][t]) for t in kept), b.encode()) for b in share.keys() - {None, a}]
            apart = [(-price(share[a][t], share[None][t]), t.encode()) for t in kept if counts[lang, a][t] and share[a][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(apart)[:20])):
                out |= {(lang, a, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("options", [{}, {"block_terms": 5, "tile": 2}])
def test_divergence_matches_plain_version(spark, rows, options):
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), top_terms=20, **options).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_divergence(rows, 3)


def test_shares_of_very_frequent_terms():
    import numpy as np

    n, total = np.array([0, 7, 10**15]), 10**15 + 1
    assert divergence.shares(n, total).tolist() == [1 + 10**9 * (int(x) + 1) // total for x in n]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_proofs(nodes):
    """(root, siblings of each leaf) by folding whole levels."""
    lines, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(own):
            for leaf in leaves:
                lines[leaf].append((i % 2, nodes[i ^ 1] if i ^ 1 < len(nodes) else None))
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        own = [sum(own[i : i + 2], []) for i in range(0, len(own), 2)]
    return nodes[0], lines


@pytest.mark.parametrize("levels", [12, 1, 3])
def test_manifest_matches_plain_version(spark, rows, levels):
    def leaf(doc_id, text, lang, source, n_chars):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    changed = lambda r: r[4] is not None and r[0] is not None and r[0] % 3 == 0
    trees = defaultdict(list)
    for r in rows:
        trees[r[2]].append((r[0] is not None, r[0] or 0, leaf(*r[:5]), leaf(*r[:4], r[4] + 1) if changed(r) else None))
    subroots, within = {}, {}
    for lang, leaves in trees.items():
        leaves.sort(key=lambda x: x[:3])
        subroots[lang], within[lang] = plain_proofs([x[2] for x in leaves])
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = plain_proofs([subroots[lang] for lang in order])
    want = Counter()
    for lang, leaves in trees.items():
        for (known, doc_id, own, received), line in zip(leaves, within[lang]):
            line = line + above[order.index(lang)]
            folded = received or own
            for second, other in line:
                folded = digest(folded) if other is None else digest(other, folded) if second else digest(folded, other)
            want[doc_id if known else None, own, subroots[lang], root, digest(*(x for _, x in line if x)), folded, received is None] += 1
    docs = spark.createDataFrame([(*r, r[4] + 1 if changed(r) else r[4]) for r in rows], SCHEMA + ", found long").repartition(6)
    assert Counter(map(tuple, manifest.verify_rows(docs, {"n_chars": "found"}, levels_at_once=levels).collect())) == want


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13, 64, 100])
def test_addresses_follow_the_order_of_completion(size):
    top = manifest.levels(size)
    log = list(manifest.completed([str(i) for i in range(size)], 0, size, 0, top))
    assert [manifest.address(height, number, size) for height, number, _ in log] == list(range(len(log)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert divergence.source_divergence(none).count() == 0
    assert manifest.verify_rows(none).count() == 0


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_match_plain_version(spark, rows):
    odd = ["", " \n\t", None, "a a a a a", "a b c a b c a", "x\n\nx\n x\nx", "end\r\nend\r\n", "| # & *", "two words", "\x0bone\x0ctwo\x1fthree four\u0085", "🙂 " * 70]
    docs = [(i, t, *r[2:]) for i, (r, t) in enumerate([(r, r[1]) for r in rows] + [(rows[0], t) for t in odd])]
    for r in quality_rules.apply_rules(spark.createDataFrame(docs, SCHEMA)).collect():
        want = plain_counts(docs[r["doc_id"]][1])
        assert tuple(r)[1:6] == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r["kept"] == (not r["base_failed"] and not r["broken_rules"])


def test_rules_tell_prose_from_junk(spark):
    prose = " ".join(f"the w{i}ord and sent{i}ence of page{i}" for i in range(20))
    texts = {
        prose: [],
        prose.replace("w", "#"): ["symbols"],
        " ".join(f"lorem{i} ipsum" for i in range(40)): ["stop_words"],
        " ".join(f"the {i}" for i in range(60)): ["word_length"],
        "\n".join([*(f"line {i} of the text and more words" for i in range(8)), *["the same line"] * 12]): ["repeated_lines"],
        "\n".join(f"- item{i} of the longer list and number{i}" for i in range(12)): ["bullet_lines"],
        "\n".join(f"Start{i} of the story and {i}..." for i in range(12)): ["cut_off_lines"],
    }
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: (r["kept"], r["broken_rules"]) for r in quality_rules.apply_rules(docs).collect()}
    assert got == {i: (not broken, broken) for i, broken in enumerate(texts.values())}
    assert quality_rules.apply_rules(docs, rules=[]).where("kept = base_failed").count() == 0
    assert quality_rules.apply_rules(docs.limit(0)).count() == 0
