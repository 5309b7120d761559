"""Surface measures of whole texts as built-in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often a lambda in `body` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITESPACE), "")


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Number of words that lie in a window of `width` words found more than once.

    Windows are compared by 64-bit hashes. Only a text with a repeated window is sorted.
    """

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def of(sorted_windows: Column) -> Column:
            last = F.size(sorted_windows) - 1
            same = lambda i, j: F.get(sorted_windows, i)["h"] == F.get(sorted_windows, j)["h"]
            repeated = F.filter(
                sorted_windows, lambda _, i: ((i > 0) & same(i, i - 1)) | ((i < last) & same(i, i + 1))
            )
            starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
            added = F.aggregate(
                starts,
                F.struct(F.lit(-width).alias("last"), F.lit(0).alias("total")),
                lambda acc, i: F.struct(i.alias("last"), (acc["total"] + F.least(F.lit(width), i - acc["last"])).alias("total")),
            )
            return added["total"]

        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(placed, of)).otherwise(0)

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - width + 1), lambda i: F.xxhash64(F.slice(hashes, i, width)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > width, let(let(hashes, windows), covered)).otherwise(0)


def with_metrics(docs: DataFrame) -> DataFrame:
    """Add the measures of `text`, all long; null counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that equal
    an earlier line), n_repeat_words (see `repeated_words`) and n_shouted (runs of two or more capitals).
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def measure(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return (
        docs.withColumn("_m", let(words_of(text), measure))
        .withColumn("_d", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))))
        .withColumns(
            {
                "n_words": F.col("_m.n_words"),
                "word_chars": F.col("_m.word_chars"),
                "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
                "n_dup_lines": F.col("_d").cast("long"),
                "n_repeat_words": F.col("_m.n_repeat_words"),
                "n_shouted": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long"),
            }
        )
        .drop("_m", "_d")
    )
