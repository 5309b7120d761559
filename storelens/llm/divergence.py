"""How far the sources of a language differ in their use of terms.

Every group (a language's documents from one source) has a smoothed share for each common term of the
language. Two groups are as far apart as the sum of the differences of their shares.

The counts of each group form a segment tree over the term ids. Equal subtrees are one shared node,
whichever groups they come from. To compare two groups, their trees are walked down together, and a pair of
nodes that comes up several times is followed once, with the number of times. Most terms are
missing or equally rare in both groups, so few pairs are left at the bottom. The ids are cut into blocks, each a
subtree of its own, so that Spark can walk the blocks in parallel and add up what they give.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import read_table, saved, ship_code

#: Shares are whole numbers of this size.
SCALE = 1_000_000_000
#: Terms of a language in one block, about.
BLOCK_TERMS = 4096
#: Bytes of a text that are cut into terms at once.
SLICE_BYTES = 1 << 20
#: Terms that a task counts before it hands the counts on.
HELD_TERMS = 200_000
#: The id of the leaf for a place without a term.
NO_TERM = -1
#: Lower-cases A-Z and turns all other ASCII characters but a-z into spaces.
_TERM_BYTES = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"


def _slices(text: bytes) -> Iterator[bytes]:
    start = 0
    while len(text) - start > SLICE_BYTES:
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end
    yield text[start:]


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences `n` and documents `docs` of each term per lang and source; a null term for the group itself."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: dict[tuple[str, str], Counter] = {}
        documents: dict[tuple[str, str], Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for group, terms in occurrences.items():
                names = [None, *(term.decode() for term in terms)]
                columns = [[group[0]] * len(names), [group[1]] * len(names), names, [0, *terms.values()]]
                columns.append([0, *map(documents[group].__getitem__, terms)])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "term", "n", "docs"])
            occurrences.clear()
            documents.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.large_binary())):
                terms = occurrences.setdefault((lang, source), Counter())
                seen: set[bytes] = set()
                for part in _slices((text.as_py() or b"").translate(_TERM_BYTES)):
                    found = part.split()
                    terms.update(found)
                    seen.update(found)
                documents.setdefault((lang, source), Counter()).update(seen)
            if sum(map(len, occurrences.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    ship_code()
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return rows.mapInArrow(count, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shared_trees(leaves: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Segment trees over the rows of `leaves`, whose length is a power of two.

    Returns the root of each row's tree, and for each level from the top the children of its nodes.
    The children on the lowest level are the leaves' values. Equal subtrees have the same number.
    """
    nodes, levels = leaves, []
    while nodes.shape[1] > 1:
        pairs = np.stack([nodes[:, ::2].ravel(), nodes[:, 1::2].ravel()], 1)
        children, same = np.unique(pairs, axis=0, return_inverse=True)
        levels.append(children)
        nodes = same.reshape(len(leaves), -1)
    return nodes[:, 0], levels[::-1]


def common_walk(roots: np.ndarray, others: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Walk pairs of trees down together, each distinct pair of nodes once.

    Returns the pairs of leaf values met at the bottom: which pair of trees, both values, and how often.
    """
    walk, times = np.arange(len(roots)), np.ones(len(roots), np.int64)
    a, b = roots, others
    for children in levels:
        walk, times = np.tile(walk, 2), np.tile(times, 2)
        a, b = children[a].T.ravel(), children[b].T.ravel()
        order = np.lexsort((b, a, walk))
        walk, a, b, times = walk[order], a[order], b[order], times[order]
        first = np.flatnonzero(np.concatenate([[True], (walk[1:] != walk[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        walk, a, b, times = walk[first], a[first], b[first], np.add.reduceat(times, first)
    return walk, a, b, times


def share(count: int, total: int, n_terms: int, prior: int) -> int:
    return 1 + SCALE * (count + prior) // (total + prior * n_terms)


def _share(count: str, total: str, n_terms: str, prior: int) -> Column:
    """As `share`, in exact decimals."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10,0)) * cast({count} + {prior} as decimal(20,0))) div cast({total} + {prior} * {n_terms} as decimal(20,0))")


def _block_distances(block: pa.Table, prior: int) -> pa.Table:
    """What one block of terms adds to the distance of each pair of a language's sources."""
    lang = block.column("lang")[0].as_py()
    numbers = {name: block.column(name).to_numpy() for name in ("total", "n_terms")}
    sources, first, row = np.unique(np.array(block.column("source").to_pylist(), object), return_index=True, return_inverse=True)
    ids = block.column("id").fill_null(-1).to_numpy()
    size = int(ids.max()) + 1
    leaves = np.full((len(sources), 1 << max(0, size - 1).bit_length()), NO_TERM)
    leaves[:, :size] = 0
    leaves[row[ids >= 0], ids[ids >= 0]] = block.column("n").to_numpy()[ids >= 0]
    values, leaves = np.unique(leaves, return_inverse=True)
    leaves = leaves.reshape(len(sources), -1)
    shares = np.array(
        [[0 if v == NO_TERM else share(int(v), int(numbers["total"][k]), int(numbers["n_terms"][k]), prior) for v in values] for k in first]
    ).reshape(len(sources), -1)
    roots, levels = shared_trees(leaves)
    found = []
    for k in range(len(sources) - 1):
        walk, a, b, times = common_walk(np.full(len(sources) - k - 1, roots[k]), roots[k + 1 :], levels)
        gaps = np.abs(shares[k][a] - shares[walk + k + 1, b]) * times
        distances = np.zeros(len(sources) - k - 1, np.int64)
        np.add.at(distances, walk, gaps)
        found += [(lang, sources[k], other, int(d)) for other, d in zip(sources[k + 1 :], distances)]
    columns = list(zip(*found)) or [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()])], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 30, prior: int = 5, top_terms: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source overuses.

    Returns lang, source, part, item, value, rank. In part `pair` the items are all other sources of the
    language, the farthest first. In part `term` they are the terms whose share in the source
    exceeds that in the whole language, at most `top_terms`. Shares are in billionths.

    Terms are runs of letters a-z and non-ASCII characters; only A-Z is lower-cased. A language's terms are those that
    at least `min_docs` of its documents have. `prior` is added to every count. A null lang, source or text counts as
    empty. A source without terms takes part; a language without common terms gives distances of 0.
    """
    counts = saved(term_counts(docs.select("lang", "source", "text")), "term-counts")
    common = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    languages = common.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    languages = counts.select("lang").distinct().join(languages, "lang", "left").na.fill(0)
    languages = saved(languages.withColumn("blocks", F.expr(f"cast(n_terms div {BLOCK_TERMS} + 1 as int)")), "languages")
    in_block = Window.partitionBy("lang", "block").orderBy("term")
    terms = common.drop("docs").join(languages.select("lang", "blocks"), "lang").withColumn("block", F.expr("cast(pmod(xxhash64(term), blocks) as int)"))
    terms = terms.withColumn("id", F.row_number().over(in_block) - 1)
    kept = saved(counts.drop("docs").join(terms.drop("blocks"), ["lang", "term"]), "common-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").na.fill(0, ["total"]).join(languages, "lang")
    groups = saved(groups, "groups")

    columns = ["lang", "block", "source", "total", "n_terms", "id", "n"]
    counted = kept.join(groups.select("lang", "source", "total", "n_terms"), ["lang", "source"]).select(*columns)
    present = groups.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumns({"id": F.lit(None).cast("int"), "n": F.lit(0).cast("long")})
    blocks = counted.unionByName(present.select(*columns)).groupBy("lang", "block")
    apart = blocks.applyInArrow(lambda block: _block_distances(block, prior), "lang string, source string, item string, value long")
    apart = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both_ways = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair")
    pairs = apart.select("lang", both_ways, "value").select("lang", "pair.*", F.lit("pair").alias("part"), "value")

    in_source, in_lang = _share("n", "total", "n_terms", prior), _share("lang_n", "lang_total", "n_terms", prior)
    shares = kept.join(groups, ["lang", "source"]).where("n > 0").withColumn("value", in_source - in_lang).where("value > 0")
    overused = shares.select("lang", "source", F.col("term").alias("item"), F.lit("term").alias("part"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, overused)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Source divergence of the whole document table; see `source_divergence`."""
    return source_divergence(read_table(spark, folder, "documents"))
