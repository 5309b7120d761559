"""Exact Jaccard self-join of documents on their word shingles, and the groups that its links form.

Documents with equal shingle sets are one class from the start. All classes order their shingles
the same way, so two similar sets must share some of their first ones, and each class is listed
under keys made of those only. The join treats sets by size:

- small sets are listed under every pair of their first shingles (fixed-size subsets), which few
  unrelated sets share;
- large sets, for which such pairs are too many, are listed under single shingles, and the inverted
  lists are scanned.

The boundary is the largest size at which listing all pairs costs no more than scanning. Sets that
may be similar to one beyond the boundary are listed both ways, so no link is lost.

A long list, such as that of a group of thousands of near copies, isn't expanded into pairs.
Its members are compared with a few pivots first, those with the fewest words of their own. Only
pairs that those links leave in different groups remain. Bitmaps of their listed shingles rule out
most of these, and the others are compared one by one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.components import connected
from storelens.llm.tables import document_key, passing_tables, read_table, saved, ship_code
from storelens.llm.words import mix, text_slices, window_hashes, word_hashes, word_spans

WIDTH = 5
#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: One document in so many is read to learn which shingles are common. This shapes the shingle
#: order, and so the cost, but never the result.
SAMPLE_ONE_IN = 16
#: Common shingles told to every task, 8 bytes each.
MAX_COMMON = 1 << 17
#: Lists with more ungrouped members than this are compared with pivots first.
LONG_LIST = 64
PIVOTS = 2
PIVOT_ROUNDS = 3
#: 64-bit words in the bitmap of a set's listed shingles.
MARK_WORDS = 8
#: Keys of long lists that each entry of such a list carries, to find a pair in few of its common lists.
LOWEST_KEYS = 16
#: Documents or pairs that a Python task gets at once. A document's listing keys can take ten times its text.
BATCH = 256
#: Bits of the filter that keeps unneeded rows from being shuffled (4 MB, whatever the input).
FILTER_BITS = 1 << 25


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than `width` has one shingle, made of all of them; without words it has none.
    """
    for first, last, data, offsets in text_slices(texts):
        starts, ends, before = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        windows = window_hashes(words, width)
        for a, b in zip(before[:-1], before[1:]):
            own = windows[a : b - width + 1] if b - a >= width else window_hashes(words[a:b], b - a) if b > a else words[:0]
            own = np.sort(own)
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def least_overlap(size: int) -> int:
    """Shingles that a set of this size shares at least with any set it links to."""
    return -(-PERCENT * size // 100)


def listing_costs(size: int, scanned: float) -> tuple[float, float]:
    """Rows for all pairs of a set's first shingles, and for its inverted lists with `scanned` others in each."""
    spare = size - least_overlap(size)
    return math.comb(spare + 2, 2), (spare + 1) * (1 + scanned)


def size_boundary(scanned: float) -> int:
    """Largest set size for which pairs are no dearer than lists."""
    size = 1
    while size < 400 and listing_costs(size + 1, scanned)[0] <= listing_costs(size + 1, scanned)[1]:
        size += 1
    return size


def among(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which of the shingles are common ones."""
    if not len(common):
        return np.zeros(len(shingles), bool)
    return common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles


def listing_keys(shingles: np.ndarray, is_common: np.ndarray, boundary: int) -> np.ndarray:
    """Keys under which a set is listed. Odd keys are single shingles, even ones are pairs."""
    size = len(shingles)
    if size < 2:  # links to equal sets only
        return shingles[:0]
    shingles = np.concatenate([shingles[~is_common], shingles[is_common]])
    spare = size - least_overlap(size)
    keys = []
    if size <= boundary:
        head = shingles[: spare + 2]
        i, j = np.triu_indices(len(head), 1)
        low, high = np.minimum(head[i], head[j]), np.maximum(head[i], head[j])
        keys.append(mix(low * np.uint64(3) + mix(high)) & ~np.uint64(1))
    if 100 * size >= PERCENT * (boundary + 1):
        keys.append(shingles[: spare + 1] | np.uint64(1))
    return np.concatenate(keys)


def key_marks(keys: np.ndarray) -> np.ndarray:
    """A bitmap of the single shingles among listing keys, in signed words."""
    bits = np.zeros(64 * MARK_WORDS, bool)
    bits[(keys[keys & np.uint64(1) == 1] >> np.uint64(1)) % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, float]:
    """Shingles that many documents share, ascending, and the mean number of others that share an uncommon one."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0))])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ONE_IN)) == 0).select("text")
    counts = sample.mapInArrow(explode, "shingle long").groupBy("shingle").count()
    shared = saved(counts.groupBy("count").agg(F.count("*").alias("shingles")), "shingle-counts").toPandas()
    rare = shared[shared["count"] < 3]
    scanned = SAMPLE_ONE_IN * float((rare["count"] * (rare["count"] - 1) * rare.shingles).sum()) / max(1, (rare["count"] * rare.shingles).sum())
    if shared["count"].max() is None or not (shared["count"] >= 3).any():
        return np.zeros(0, np.uint64), scanned
    top = counts.where("count >= 3").orderBy(F.desc("count"), "shingle").limit(MAX_COMMON).select("shingle").toPandas()
    return np.sort(top.shingle.to_numpy(np.int64).view(np.uint64)), scanned


def _described(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, size (of its shingle set), own (how many of them are not common), set_id, listing keys and their marks.

    `set_id` is equal for equal sets and null for empty ones.
    """

    def lists_of(arrays: list[np.ndarray]) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))

    common, scanned = common_shingles(docs)
    boundary = size_boundary(scanned)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, own, ids, keys = [], [], [], []
            for shingles in shingle_sets(batch.column(1)):
                is_common = among(shingles, common)
                sizes.append(len(shingles))
                own.append(len(shingles) - int(is_common.sum()))
                ids.append(hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None)
                keys.append(listing_keys(shingles, is_common, boundary))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(own, pa.int64()), pa.array(ids, pa.binary())]
            columns += [lists_of([k.view(np.int64) for k in keys]), lists_of([key_marks(k) for k in keys])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "own", "set_id", "keys", "marks"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(describe, "doc_id long, size long, own long, set_id binary, keys array<long>, marks array<long>")


def sketch(shingles: np.ndarray) -> bytes:
    """A bitmap of a whole set, of four to eight bits a shingle."""
    bits = np.zeros(max(64, 1 << (4 * len(shingles)).bit_length()), bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def may_be_similar(left: bytes, right: bytes, left_size: int, right_size: int) -> bool:
    """Whether two sets can be similar, as far as their sketches tell.

    A bit that only one sketch has is a shingle that the other set lacks.
    """
    a, b = np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)
    length = min(len(a), len(b))
    # Folded, the longer one is what it would be at the shorter length.
    a, b = np.bitwise_or.reduce(a.reshape(-1, length)), np.bitwise_or.reduce(b.reshape(-1, length))
    shared = min(left_size - int(np.bitwise_count(a & ~b).sum()), right_size - int(np.bitwise_count(b & ~a).sum()))
    return 100 * shared >= PERCENT * (left_size + right_size - shared)


@F.arrow_udf(T.BooleanType())
def _may_link(left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array) -> pa.Array:
    return pa.array(map(may_be_similar, *(c.to_pylist() for c in (left, right, left_size, right_size))), pa.bool_())


@F.arrow_udf(T.BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for x, y in zip(left, right):
        a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
        shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
        found.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
    return pa.array(found, pa.bool_())


def _likely_in(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Rows whose `column` is among the values of the one-column table `members`, and some others.

    A join must follow. This only spares it most other rows, by a bitmap that is sent to all tasks.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    marked = members.select(F.pmod(F.xxhash64(members.columns[0]), F.lit(FILTER_BITS)).alias("_place"))
    bitmap = marked.groupBy(F.expr("_place div 64").alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    placed = rows.withColumn("_place", place).withColumn("_word", F.expr("_place div 64"))
    found = placed.join(F.broadcast(bitmap), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)  # at most FILTER_BITS / 64 rows
    return found.select(*rows.columns)


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets of the documents in `ids` and of a few others, with their sizes and sketches."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(s.tobytes(), len(s), sketch(s)) for s in shingle_sets(batch.column(1))]
            sets, sizes, sketches = zip(*found) if found else ((), (), ())
            columns = [batch.column(0), pa.array(sets, pa.binary()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "shingles", "size", "sketch"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _likely_in(rows, "doc_id", ids).mapInArrow(describe, "id long, shingles binary, size long, sketch binary")


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()


def _links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar.

    Sketches, a small part of the size of the sets, rule out most others, so that few whole sets are shuffled.
    """
    with passing_tables() as kept:
        pairs = kept(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
        sets = kept(_sets_of(docs, _members(pairs)), "shingle-sets", BATCH)
        sketches = sets.select("id", "sketch", "size")
        sketched = pairs.join(sketches.toDF("a", "left", "left_size"), "a").join(sketches.toDF("b", "right", "right_size"), "b")
        likely = kept(sketched.where(_may_link("left", "right", "left_size", "right_size")).select("a", "b").distinct(), "likely-pairs")
        sets = _likely_in(sets.select("id", "shingles"), "id", _members(likely))
        left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
        return saved(likely.join(left, "a").join(right, "b").where(_similar("left", "right")).select("a", "b"), "links", BATCH)


def _grouped(lists: DataFrame, groups: DataFrame | None) -> DataFrame:
    """List entries with their present group; lists within one group are done and go.

    `minor` marks entries outside the list's first group.
    """
    if groups is None:
        lists = lists.withColumn("group", F.col("id"))
    else:
        lists = lists.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    spread = lists.groupBy("key").agg(F.min("group").alias("main"), F.max("group").alias("_last")).where("main < _last")
    return lists.join(spread.drop("_last"), "key").withColumn("minor", F.col("group") != F.col("main"))


def _candidates(lists: DataFrame) -> DataFrame:
    """Pairs from different groups in a common list that may share enough shingles.

    Two large sets share at least as many listed shingles as their overlap needs beyond the
    unlisted rest, which rules out most documents that share a passage only.
    """
    minor = lists.where("minor").select("key", F.col("id").alias("a"), F.col("group").alias("ga"), F.col("size").alias("na"))
    other = lists.select("key", F.col("id").alias("b"), F.col("group").alias("gb"), F.col("size").alias("nb"), F.col("minor").alias("mb"))
    fits = f"100 * least(na, nb) >= {PERCENT} * greatest(na, nb)"
    pairs = minor.join(other, "key").where(f"ga <> gb and (not mb or a < b) and {fits}")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "na", "nb", (F.col("key") % 2 != 0).alias("single"))
    shared = pairs.groupBy("a", "b").agg(
        F.max(F.greatest("na", "nb")).alias("large"), F.min(F.least("na", "nb")).alias("small"),
        F.count_if("single").alias("singles"), F.count_if(~F.col("single")).alias("subsets"),
    )
    needed = F.ceil((F.col("large") + F.col("small")) * PERCENT / (100 + PERCENT) - 1e-6)
    unlisted = F.ceil(F.col("large") * PERCENT / 100 - 1e-6) - 1
    return shared.where((F.col("subsets") > 0) | (F.col("singles") + unlisted >= needed)).select("a", "b")


def _long_lists(lists: DataFrame) -> DataFrame:
    """Keys of lists with many members outside the list's first group."""
    return lists.groupBy("key").agg(F.count_if("minor").alias("minors")).where(f"minors > {LONG_LIST}").select("key")


def _long_list_candidates(lists: DataFrame, marks: DataFrame) -> DataFrame:
    """As `_candidates`, for long lists, with the bitmap of each document.

    A bit that only one bitmap has is a listed shingle that the other set lacks, which bounds how
    many they share. A pair comes from its lowest common key only, as far as `lowest` tells.
    """
    lowest = lists.groupBy("id").agg(F.slice(F.sort_array(F.collect_list("key")), 1, LOWEST_KEYS).alias("lowest"))
    lists = saved(lists.join(lowest.join(marks, "id"), "id"), "marked-lists")
    columns = ["id", "group", "size", "minor", "marks", "lowest"]
    left, right = (lists.select("key", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in "ab")
    large, small = F.greatest("size_a", "size_b"), F.least("size_a", "size_b")
    needed = F.ceil((large + small) * PERCENT / (100 + PERCENT) - 1e-6)
    unlisted = F.ceil(large * PERCENT / 100 - 1e-6) - 1

    def shared_at_most(a: str, b: str) -> Column:
        listed = F.col(f"size_{a}") - F.ceil(F.col(f"size_{a}") * PERCENT / 100 - 1e-6) + 1
        return listed - sum(F.bit_count(F.expr(f"marks_{a}[{k}] & ~marks_{b}[{k}]")) for k in range(MARK_WORDS))

    may_link = (F.col("key") % 2 == 0) | (F.least(shared_at_most("a", "b"), shared_at_most("b", "a")) + unlisted >= needed)
    is_lowest = F.coalesce(F.array_min(F.array_intersect("lowest_a", "lowest_b")), F.col("key")) >= F.col("key")
    apart = F.expr("group_a <> group_b and (not minor_b or id_a < id_b)") & (100 * small >= PERCENT * large)
    pairs = left.where("minor_a").join(right, "key").where(apart & may_link & is_lowest)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id, a row per input row.

    `component_id` is the smallest doc_id that links reach. Words are split at ASCII white space
    and A-Z counts as a-z. A null or blank text is linked with nothing. Rows that share a doc_id
    count as one document. A row without one joins no group but that of its exact copies.
    """
    ship_code()
    with passing_tables() as kept:
        described = kept(_described(docs), "shingle-keys", BATCH)
        rows = saved(described.select("doc_id", "size", "set_id"), "shingle-counts")
        of_set = described.where("set_id is not null").groupBy("set_id")
        classes = saved(of_set.agg(F.min("doc_id").alias("id"), F.any_value("marks").alias("marks")), "shingle-classes")
        keyed = of_set.agg(F.min("doc_id").alias("id"), *[F.any_value(c).alias(c) for c in ("size", "own", "keys")])
        listed = keyed.where("id is not null").select("id", "size", "own", F.explode("keys").alias("key"))
        repeated = kept(listed.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
        lists = saved(_likely_in(listed, "key", repeated).join(repeated, "key"), "shingle-lists")
    links: DataFrame | None = None
    groups: DataFrame | None = None

    def add(found: DataFrame) -> None:
        nonlocal links, groups
        links = found if links is None else links.unionByName(found)
        groups = connected(links)

    for _ in range(PIVOT_ROUNDS):
        open_lists = _grouped(lists, groups)
        long = saved(open_lists.join(_long_lists(open_lists), "key"), "long-lists")
        if long.isEmpty():
            break
        drawn = long.where("minor").groupBy("key", F.pmod(F.xxhash64("group"), F.lit(PIVOTS)).alias("draw"))
        pivots = drawn.agg(F.min(F.struct("own", "id", "size", "group")).alias("pivot"))
        pairs = long.join(pivots, "key").where("group <> pivot.group").where(
            f"100 * least(size, pivot.size) >= {PERCENT} * greatest(size, pivot.size)"
        )
        # A document is in many long lists with much the same members; the most central pivots of all of them do.
        central = pairs.groupBy("id", "draw").agg(F.min("pivot").alias("pivot"))
        add(_links(docs, central.select(F.col("id").alias("a"), F.col("pivot.id").alias("b"))))
    open_lists = saved(_grouped(lists, groups), "open-lists")
    long = saved(_long_lists(open_lists), "long-keys")
    # A pair with a long list in common is found there, so the short lists need not count that one.
    pairs = _candidates(open_lists.join(long, "key", "left_anti"))
    long_pairs = _long_list_candidates(open_lists.join(long, "key"), classes.select("id", "marks"))
    add(_links(docs, pairs.unionByName(long_pairs)))
    named = classes.select("set_id", "id").join(groups, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    return rows.join(named, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole document table; see `near_duplicate_groups`."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without near duplicates, and of each group the one with the smallest id, once.

    Rows count as one document only if both id and text are equal. So rows without an id, or with one
    that other texts have too, go only if their own text is a near duplicate or an exact copy. A
    group's row without an id stays only if no row of the group has one.
    """
    keyed = docs.withColumn("_key", document_key())
    groups = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    linked = saved(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_key"), "component_id").distinct(), "near-duplicates")
    members = linked.unionByName(linked.select(F.col("component_id").alias("_key"), "component_id").distinct())
    ids = _likely_in(keyed.select("_key", "doc_id"), "_key", members.select("_key")).distinct()
    members = saved(members.join(ids, "_key"), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_key")).alias("first"))
    dropped = members.select("_key").join(first.select("first._key"), "_key", "left_anti")
    return keyed.join(dropped, "_key", "left_anti").dropDuplicates(["_key"]).select(*docs.columns)
