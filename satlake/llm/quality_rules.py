"""Quality rules: a table of thresholds compiled into one projection.

Every measure and every rule is a built-in column expression, so the filter
runs inside the scan without a shuffle or a user function.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is was that it for on are with as by at from this an be or a "
    "le la les de des du et en un une que qui est dans pour pas par sur au "
    "der die das und ein eine nicht ist mit von zu den sich auf im für "
    "el los las y del se con su para es al lo como"
).split()

#: What the rules may test, as SQL over the counted columns.
MEASURES = {
    "mean_word_chars": "word_chars / nullif(n_words, 0)",
    "symbols_per_word": "n_symbols / nullif(n_words, 0)",
    "capital_ratio": "n_capitals / nullif(word_chars, 0)",
    "stop_word_ratio": "n_stop_words / nullif(n_words, 0)",
    "duplicate_line_ratio": "n_dup_lines / nullif(n_lines, 0)",
}

#: (measure, least value, greatest value); None leaves a side open.  A text is kept if all hold.
RULES = (
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.2),
    ("capital_ratio", None, 0.5),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.6),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
          "n_stop_words")


def _removed(text: Column, characters: str) -> Column:
    """Number of characters of ``text`` that are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _let(value: Column, body) -> Column:
    """Compute ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more.

    The windows are sorted by hash, so equal ones are neighbours; the start
    positions of those are then sorted, and each adds the words up to the next
    start, or a whole window.
    """
    def is_repeated(ordered):
        return lambda x, i: ((x["hash"] == F.get(ordered, i + 1)["hash"])
                             | ((i > 0) & (x["hash"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"])))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    starts = _let(ordered, lambda o: F.sort_array(F.transform(
        F.filter(o, lambda x, i: F.coalesce(is_repeated(o)(x, i), F.lit(False))), lambda x: x["start"])))
    added = _let(starts, lambda s: F.transform(
        s, lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - start, F.lit(WINDOW)))))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(F.lit(0))


def compile_rules(rules: Iterable[tuple[str, float | None, float | None]]) -> Column:
    """One boolean column that is true where every rule of the table holds."""
    verdict = F.lit(True)
    for measure, least, greatest in rules:
        value = F.expr(MEASURES[measure])
        if least is not None:
            verdict = verdict & (value >= least)
        if greatest is not None:
            verdict = verdict & (value <= greatest)
    return F.coalesce(verdict, F.lit(False))


def apply_quality_rules(docs: DataFrame, rules=RULES, text_col: str = "text") -> DataFrame:
    """Add the counted columns, ``base_failed`` and ``kept`` to every row of ``docs``.

    Words are runs of characters other than ASCII white space.  ``base_failed``
    marks texts of fewer than 20 words and texts of which more than 30% of the
    words lie in repeated 8-word windows; ``kept`` is false for those and for
    texts that break a rule.  A null or empty text has no words and fails.
    Repeated rows are judged one by one.  Columns of ``docs`` that have the
    name of an added column are replaced.
    """
    docs = docs.drop(*(c for c in (*COUNTS, "base_failed", "kept") if c != text_col))
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaces = f"[{SPACES}]+"
    stripped = F.btrim(text, F.lit(SPACES))
    counted = docs.select(
        "*",
        F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, spaces)).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        (F.length(text) - _removed(text, SPACES)).alias("word_chars"),
        _removed(text, SYMBOLS).alias("n_symbols"),
        _removed(text, CAPITALS).alias("n_capitals"),
    )
    hashed = counted.select(
        "*", F.size("_words").alias("n_words"), F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: w.isin(_with_capitals(STOP_WORDS)))).alias("n_stop_words"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    ).drop("_words", "_lines")
    windows = hashed.select("*", F.when(
        F.col("n_words") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.greatest(F.col("n_words") - WINDOW, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))
    ).otherwise(F.array().cast("array<bigint>")).alias("_windows"))
    repeated = windows.select("*", _repeated_words(F.col("_windows")).alias("n_repeat_words"))
    # Unlike a projection, explode keeps a later filter on the verdict from copying all of the above into itself.
    counts = repeated.select(*docs.columns, F.explode_outer(F.array(F.struct(
        *(F.col(c).cast("long").alias(c) for c in COUNTS)))).alias("_counts")).select(*docs.columns, "_counts.*")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.select("*", base_failed.alias("base_failed"), (~base_failed & compile_rules(rules)).alias("kept"))


def _with_capitals(words: list[str]) -> list[str]:
    return [*words, *(w.capitalize() for w in words)]
