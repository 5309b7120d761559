"""Quality rules whose cutoffs carry a guarantee.

Each rule rejects documents in which a share, such as symbols per word, exceeds a cutoff. Labelled
documents decide how strict a cutoff may be: it is allowed for a stratum if the exact binomial test
shows that it rejects at most a given part of that stratum's good documents. The tests of all
strata, rules and cutoffs together are wrong with at most the given probability (Bonferroni).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import read_table, saved
from storelens.llm.text_metrics import with_metrics

#: Share of a document that each rule looks at.
RULES = {
    "symbols": "n_symbols / n_words",
    "repeats": "n_repeat_words / n_words",
    "shouting": "n_shouted / n_words",
    "duplicate_lines": "n_dup_lines / n_words",
}


@dataclass(frozen=True)
class Risk:
    """At most `false_rejection` of the good documents of any stratum go, with `confidence`."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    cutoffs: tuple[float, ...] = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in log space; 1 where k >= n * p."""

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + math.log(p / (1 - p))
        top = F.greatest(acc["sum"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(F.least(acc["sum"], term) - top))).alias("sum"))

    first = n * math.log1p(-p)
    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    total = F.aggregate(terms, F.struct(first.alias("term"), first.alias("sum")), add, lambda acc: F.exp(acc["sum"]))
    return F.when(k < n * p, total).otherwise(1.0)


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: Risk) -> DataFrame:
    """Per `stratum`, a map from rule to its strictest allowed cutoff. Rules without one are left out."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    rules = F.explode(F.map_from_arrays(F.array(*map(F.lit, RULES)), F.array(*[F.col(r) for r in RULES]))).alias("rule", "value")
    counted = (
        measured.where("n_words > 0").join(good, "doc_id", "left_semi")
        .select("stratum", rules)
        .groupBy("stratum", "rule")
        .agg(F.count("*").alias("n"), *[F.count_if(F.col("value") > c).alias(f"over_{k}") for k, c in enumerate(risk.cutoffs)])
    )
    tests = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.col(f"over_{k}").alias("k")) for k, c in enumerate(risk.cutoffs)])
    tested = counted.select("stratum", "rule", "n", F.explode(tests).alias("test"))
    n_tests = F.broadcast(tested.agg(F.count("*").alias("tests")))
    tail = binomial_tail(F.col("test.k"), F.col("n"), risk.false_rejection / len(RULES))
    allowed = tested.join(n_tests).where(tail * F.col("tests") <= 1 - risk.confidence)
    strictest = allowed.groupBy("stratum", "rule").agg(F.min("test.cutoff").alias("cutoff"))
    return strictest.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """Measures and verdict of every document, a row per input row.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under
    20 words, or over 30 % of them in repeated windows), kept. A stratum is a language, with null as
    one of its own. A stratum with too few labels for a guarantee rejects nothing beyond the base rule.
    """
    stratum = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    measured = with_metrics(docs.select("doc_id", "text", stratum.alias("stratum"))).drop("text")
    measured = saved(measured, "text-metrics").withColumns({r: F.when(F.col("n_words") > 0, F.expr(e)) for r, e in RULES.items()})
    cutoffs = certified_cutoffs(measured, labels, risk)
    over = [F.coalesce(F.col(r) > F.col("cutoffs")[r], F.lit(False)) for r in RULES]
    rejected = over[0] | over[1] | over[2] | over[3]
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~rejected).alias("kept"),
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over the whole document table; see `apply_quality_rules`."""
    return apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
