"""Quality rules: a table of thresholds compiled into Spark expressions.

A rule bounds the ratio of two counts of a text, such as symbols to words. The
whole table becomes one column of a projection, so that scoring a corpus is a
single pass over it, without a shuffle and without Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: Frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on are by this"
    " der die das und ist nicht ein eine von mit den zu für auf dem sich"
    " le la les des et est que une dans pour qui pas sur du au ce"
    " el los las en por con del se lo como más para su al es y de"
).split()


class Rule(NamedTuple):
    """``part`` divided by ``whole`` must be from ``least`` to ``most``."""

    name: str
    part: str
    whole: str
    least: float
    most: float


RULES = [
    Rule("word_length", "word_chars", "n_words", 3.0, 12.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.05, 1.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", 0.0, 0.9),
    Rule("cut_off_lines", "n_cut_off_lines", "n_lines", 0.0, 0.3),
]


def compiled(rules: list[Rule]) -> Column:
    """The names of the rules that a row of counts breaks. A text without
    words or lines has no ratio and breaks no rule."""

    def broken(rule: Rule) -> Column:
        ratio = F.try_divide(F.col(rule.part).cast("double"), F.col(rule.whole).cast("double"))
        return F.when(~ratio.between(rule.least, rule.most), rule.name)

    return F.array_compact(F.array(*map(broken, rules))) if rules else F.array().cast("array<string>")


def counts(text: Column) -> dict[str, Column]:
    """Counts over the columns ``words`` and ``lines`` of a text, the lines being those with a word."""
    matching = lambda pattern: F.size(F.filter("lines", lambda line: line.rlike(pattern)))
    return {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_stop_words": F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": matching(rf"^[{SPACE}]*[-*•‣●]"),
        "n_cut_off_lines": matching(rf"(\.\.\.|…)[{SPACE}]*$"),
    }


def with_repeated_words(texts: DataFrame, size: int = 3) -> DataFrame:
    """Add ``n_repeat_words``: the words in runs of ``size`` words that stand
    in the text at least twice. Half a hash of each run and its place make one
    number; in the order of these numbers, a run that occurs again has a
    neighbour with its hash. Only such runs are then compared by their words."""
    word_at = lambda i, k: F.get("words", i.cast("int") + k)
    half = lambda x: F.shiftright(x, 32)
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(0)))
    hashed = F.transform(starts, lambda word, i: F.shiftleft(half(F.xxhash64(word, *(word_at(i, k) for k in range(1, size)))), 32).bitwiseOR(i.cast("long")))
    texts = texts.withColumn("hashed", F.sort_array(hashed))

    def beside_equal(column: str, part: Callable[[Column], Column]) -> Column:
        equal = lambda x, i: (part(x) == part(F.get(column, i - 1))) | (part(x) == part(F.get(column, i + 1)))
        return F.filter(column, lambda x, i: F.coalesce(equal(x, i), F.lit(False)))

    def run(x: Column) -> Column:
        at = x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
        return F.struct(F.struct(*(word_at(at, k) for k in range(size))).alias("run"), at.alias("at"))

    texts = texts.withColumn("runs", F.sort_array(F.transform(beside_equal("hashed", half), run)))
    texts = texts.withColumn("repeated", F.sort_array(F.transform(beside_equal("runs", lambda x: x["run"]), lambda x: x["at"])))
    start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate("repeated", start, lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(size), at - s["last"])).alias("n")), lambda s: s["n"])
    return texts.withColumn("n_repeat_words", covered).drop("hashed", "runs", "repeated")


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] = RULES, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """(``id_col``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, broken_rules) for every row of ``docs``.

    ``base_failed`` marks texts of fewer than ``least_words`` words, or with
    more than ``most_repeated`` percent of them in repeated runs of three. The
    others are kept if they break none of ``rules``. A NULL text has no words."""
    words = F.array_remove(F.split("text", f"[{SPACE}]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select("id", "text", words.alias("words"), lines.alias("lines"))
    counted = with_repeated_words(texts).select("id", *(c.cast("long").alias(n) for n, c in counts(F.col("text")).items()), F.col("n_repeat_words").cast("long"))
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = counted.select("*", base_failed.alias("base_failed"), compiled(rules).alias("broken_rules"))
    kept = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(F.col("id").alias(id_col), *base, kept.alias("kept"), "broken_rules")
