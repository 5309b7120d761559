"""Mixing documents to target token totals of soft domains.

A classifier learned from the label table gives each document a posterior over domains, so a
document may belong to several in part. Projected gradient descent then fits a nonnegative rate for
each document, so that the expected tokens of every domain match its target in least squares. Each
step is one aggregation over the documents. Rates follow from the few sums it returns.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import document_key, read_table, saved
from storelens.llm.text_metrics import SYMBOLS, words_of

DOMAINS = ("clean", "low_quality", "toxic")
#: Share of the mixture's tokens that each domain should have.
TARGETS = {"clean": 0.98, "low_quality": 0.02, "toxic": 0.0}
#: Labelled documents that the classifier learns from, at most about.
MAX_LABELLED = 20_000
#: The mixture asks for this many times the tokens of the clean documents, so that each of them stays.
HEADROOM = 1.05
#: Words that the classifier looks at.
MAX_WORDS = 2_000
FORM = ["symbols", "shouted", "distinct"]


def with_form(docs: DataFrame) -> DataFrame:
    """Add `n_tokens` (words of `text`), `words` (distinct, lower case) and the text's form. Null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    return docs.withColumn("words", words_of(F.lower(text))).withColumns(
        {
            "n_tokens": F.size("words").cast("long"),
            "symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))) / size,
            "shouted": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")) / size,
            "distinct": F.size(F.array_distinct("words")) / F.greatest(F.size("words"), F.lit(1)),
            "words": F.array_distinct("words"),
        }
    )


def telling_words(training: DataFrame) -> list[str]:
    """The words whose documents differ most from all others in domain, by the chi-squared statistic."""
    sizes = {row.label: row["count"] for row in training.groupBy("label").count().collect()}
    counted = training.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("label") == k).alias(f"n_{int(k)}") for k in sizes]
    )
    spread = F.lit(0.0)
    for k, size in sizes.items():
        expected = F.col("n") * (size / sum(sizes.values()))
        spread = spread + F.pow(F.col(f"n_{int(k)}") - expected, 2) / expected
    top = counted.where("n >= 5").orderBy(spread.desc(), "word").limit(MAX_WORDS)
    return [row.word for row in top.select("word").collect()]


def domain_of(quality: Column, toxic: Column) -> Column:
    return F.when(toxic == 1, 2.0).when(quality == 0, 1.0).when(quality == 1, 0.0)


def domain_posteriors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id`, `n_tokens` and `posterior` (an array in the order of DOMAINS) of every document.

    Without any usable label every document is clean.
    """
    labels = labels.select("doc_id", domain_of(F.col("quality"), F.col("toxic")).alias("label")).where("label is not null")
    labels = labels.dropDuplicates(["doc_id"])
    share = min(1.0, MAX_LABELLED / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    docs = docs.select("doc_id", "text")
    training = with_form(docs.join(F.broadcast(drawn), "doc_id")).select("label", "words", *FORM)
    training = saved(training, "mixing-training")
    seen = training.select("label").distinct().count()
    if seen < 2:
        only = training.first()
        share_of = F.array(*[F.lit(1.0 if k == int(only.label if only else 0) else 0.0) for k in range(len(DOMAINS))])
        return with_form(docs).select("doc_id", "n_tokens", share_of.alias("posterior"))
    words = telling_words(training) or [""]
    counter = CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="known", binary=True)
    assembler = VectorAssembler(inputCols=[*FORM, "known"], outputCol="features")

    def features(described: DataFrame) -> DataFrame:
        return assembler.transform(counter.transform(described))

    model = LogisticRegression(family="multinomial", maxIter=30, regParam=0.0003).fit(features(training))
    scored = model.transform(features(with_form(docs)))
    padded = F.concat(vector_to_array("probability"), F.array_repeat(F.lit(0.0), len(DOMAINS)))
    return scored.select("doc_id", "n_tokens", F.slice(padded, 1, len(DOMAINS)).alias("posterior"))


def stepped_rate(changes: list[list[float]], posterior: list[Column]) -> Column:
    """Rate of a row after gradient steps from rate 1, each cut off at zero. `changes` has a factor per domain for each step.

    The steps are data, not code, so Spark compiles the same expression once for any number of them.
    """

    def step(rate: Column, change: Column) -> Column:
        total = change[0] * posterior[0]
        for k in range(1, len(posterior)):
            total = total + change[k] * posterior[k]
        return F.greatest(F.lit(0.0), rate - total)

    return F.aggregate(F.lit(changes), F.lit(1.0), step)


def fit_rates(table: DataFrame, targets: list[float], steps: int = 40, tolerance: float = 1e-3) -> Column:
    """Rate of each row of `table` (`n_tokens`, `posterior`), as an expression of its posterior.

    Minimises the squared gaps between each domain's sum of rate * n_tokens * posterior and its
    target, each gap relative to the domain's size. Starts at rate 1 and stops once a step moves no
    domain by more than `tolerance` of the total target, or after `steps`.
    """
    p = [F.col("posterior")[k] for k in range(len(targets))]
    pairs = [F.sum(F.col("n_tokens") * a * b) for a in p for b in p]
    flat = [x or 0.0 for x in table.agg(*pairs).first()]
    overlap = [flat[k * len(p) : (k + 1) * len(p)] for k in range(len(p))]
    weight = [1 / row[k] if row[k] > 0 else 0.0 for k, row in enumerate(overlap)]
    step = 1 / max([sum(w * x for x in row) for w, row in zip(weight, overlap)] + [1e-9])
    changes: list[list[float]] = []
    rate, before = F.lit(1.0), [float("inf")] * len(p)
    for _ in range(steps):
        sums = table.agg(*[F.sum(rate * F.col("n_tokens") * a) for a in p]).first()
        gaps = [(s or 0.0) - t for s, t in zip(sums, targets)]
        if max(abs(g - b) for g, b in zip(gaps, before)) <= tolerance * sum(targets):
            break
        before = gaps
        changes.append([step * w * g for w, g in zip(weight, gaps)])
        rate = stepped_rate(changes, p)
    return rate


def mixture_rates(docs: DataFrame, labels: DataFrame, shares: dict[str, float] = TARGETS) -> DataFrame:
    """Rate at which to take each document: doc_id, n_tokens, posterior, rate. A row per input row.

    A rate above 1 asks for repeats, a rate below 1 is the chance to be taken. Blank or null texts
    have no tokens but a rate like any other.
    """
    table = saved(domain_posteriors(docs, labels), "posteriors")
    clean = table.agg(F.sum(F.col("n_tokens") * F.col("posterior")[0])).first()[0] or 0.0
    total = HEADROOM * clean / max(shares["clean"], 1e-9)
    return table.withColumn("rate", fit_rates(table, [total * shares[d] for d in DOMAINS]))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rates of the whole document table; see `mixture_rates`."""
    return mixture_rates(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def take_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mixture takes, each once. A hash of id and text draws those with a rate below 1."""
    keyed = docs.withColumn("_key", document_key())
    labels = keyed.select("doc_id", "_key").join(read_table(spark, folder, "labels"), "doc_id")
    labels = saved(labels.select(F.col("_key").alias("doc_id"), "quality", "toxic"), "mixing-labels")
    rates = mixture_rates(keyed.select(F.col("_key").alias("doc_id"), "text"), labels)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mixture")), F.lit(1 << 30)) / float(1 << 30)
    left_out = rates.where(draw >= F.col("rate")).select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(left_out, "_key", "left_anti").select(*docs.columns)
