"""Quality rules whose limits follow each language and source instead of being fixed.

Text statistics are computed inside each row. Quantile sketches of them, one per language and
source, merge into one per language and one over all, and give the range in which ordinary
documents of a group lie. A document outside its group's range fails.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import store_table

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
#: For each statistic, the least spread assumed between a group's quartiles.
SPREADS = {"symbols_per_word": 0.1, "repeated_lines": 0.1, "word_length": 1.0}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words in runs of eight that occur twice or more, each word counted once."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        twice = bound(ordered, lambda s: F.filter(s, lambda x, k: (
            x["run"].eqNullSafe(F.get(s, k - 1)["run"]) | x["run"].eqNullSafe(F.get(s, k + 1)["run"]))))
        places = F.array_sort(F.transform(twice, lambda x: x["at"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            places, start, lambda a, p: F.struct(p.alias("last"), (a["words"] + F.least(F.lit(WINDOW), p - a["last"])).alias("words")),
            lambda a: a["words"])

    def of_hashes(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW))))
        return bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))

    return F.when(F.size(words) > WINDOW, bound(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)).otherwise(0)


def statistics(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Word, symbol, line and repetition counts of each whole text, with its id and groups."""
    named = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *(F.col(g).alias(f"group{k}") for k, g in enumerate(groups)))
    lines = bound(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                  lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    words = bound(F.filter(F.split("text", SPACE + "+"), lambda w: w != ""),
                  lambda w: F.struct(F.size(w).alias("all"), repeated_words(w).alias("again")))
    return named.select(
        "id", *(f"group{k}" for k in range(len(groups))), words.alias("words"), lines.alias("lines"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACE))).alias("word_chars"), F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
    ).select(
        "id", *(f"group{k}" for k in range(len(groups))), F.col("words.all").cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), F.col("lines.again").cast("long").alias("n_dup_lines"),
        F.col("words.again").cast("long").alias("n_repeat_words"), F.col("lines.all").alias("n_lines"))


def judge(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source"), *, reach: float = 3.0, trusted_rows: int = 100) -> DataFrame:
    """Each document's statistics, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated runs of eight.
    Others are kept if symbols per word, the share of repeated lines and the mean word length
    lie within ``reach`` quartile distances of the middle half of their group. A group's limits
    are averaged with those of its first grouping column, and these with those of all documents.
    Limits weigh as much as their documents, the wider ones as much as ``trusted_rows``, so they
    follow a growing group gradually. Null and blank texts fail; null groups are groups;
    repeated rows count and return as often as they occur.
    """
    keys = [f"group{k}" for k in range(len(groups))]
    rates = {"symbols_per_word": F.col("n_symbols") / F.col("n_words"), "repeated_lines": F.col("n_dup_lines") / F.col("n_lines"),
             "word_length": F.col("word_chars") / F.col("n_words")}
    counted = store_table(statistics(df, id_col, text_col, groups), "statistics")
    rated = counted.withColumns({n: F.when(F.col("n_words") > 0, r) for n, r in rates.items()})
    sketches = store_table(rated.where("n_words > 0").groupBy(*keys).agg(F.count("*").alias("rows"), *(F.kll_sketch_agg_double(n).alias(n) for n in rates)), "sketches")

    def merged(*by: str) -> DataFrame:
        return sketches.groupBy(*by).agg(F.sum("rows").alias("rows"), *(F.kll_merge_agg_double(n).alias(n) for n in rates))

    def limits(sketched: DataFrame, name: str) -> DataFrame:
        ranges = []
        for n, spread in SPREADS.items():
            low, high = (F.kll_sketch_get_quantile_double(n, F.lit(q)) for q in (0.25, 0.75))
            reached = reach * F.greatest(high - low, F.lit(spread))
            ranges.append(F.struct((low - reached).alias("low"), (high + reached).alias("high")).alias(n))
        return sketched.select(*(c for c in keys if c in sketched.columns), "rows", F.struct(*ranges).alias(name))

    own, wide, every = limits(sketches, "own"), limits(merged(keys[0]), "wide").withColumnsRenamed({"rows": "wide_rows", keys[0]: "key"}), limits(merged(), "every").drop("rows")
    def blended(near: str, rows: str, far: Callable[[str, str], Column]) -> Callable[[str, str], Column]:
        weight = F.col(rows) / (F.col(rows) + trusted_rows)
        return lambda n, end: weight * F.col(f"{near}.{n}.{end}") + (1 - weight) * far(n, end)

    limit = blended("own", "rows", blended("wide", "wide_rows", lambda n, end: F.col(f"every.{n}.{end}")))
    chosen = (
        own.join(wide, own[keys[0]].eqNullSafe(wide["key"])).crossJoin(every)
        .select(*(F.col(k).alias(f"of_{k}") for k in keys),
                F.struct(*(F.struct(*(limit(n, end).alias(end) for end in ("low", "high"))).alias(n) for n in rates)).alias("limits")))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    inside = [F.col(n).between(F.col(f"limits.{n}.low"), F.col(f"limits.{n}.high")) for n in rates]
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rated.join(chosen, same, "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & F.coalesce(inside[0] & inside[1] & inside[2], F.lit(False))).alias("kept"))
