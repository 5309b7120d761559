"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are cut into overlapping parts of a passage's length, so that long items are found
like short ones. The parts become TF-IDF vectors, with document frequencies counted over the whole
corpus. A distributed randomised singular value decomposition gives the latent space that they span.
Every overlapping passage of every document is projected into it, and passages with a high cosine to
a part are candidates. A candidate is a leak if the text around it keeps enough of the whole item's
words close together and in their order (longest common subsequence), or fewer of them with the item's
answer nearby. Short items must be there word for word, as their words are common in any text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import document_key, read_table, saved, ship_code
from storelens.llm.words import text_slices, word_hashes, word_spans

#: Words from one passage to the next; a passage is twice as long.
STRIDE = 32
#: Parts of benchmark items searched for in one pass over the corpus, which bounds what tasks are sent.
PARTS_PER_PASS = 500
RANK = 256
#: Words in more than this share of documents say little and are left out ...
COMMON = 0.02
#: ... but for this many of the rarest words of each part.
RAREST = 8
#: The words that a text keeps of an item must stand within this many times the item's length.
SPREAD = 2
#: Items with fewer words must be in the text unchanged ...
SHORT_ITEM = 8
#: ... and those with fewer than this, such as a bare name, must be the whole text.
BARE_ITEM = 4
_SENTENCE_END = re.compile(r"[.!?]\s+")


@dataclass(frozen=True)
class LeakRule:
    """What makes a passage a candidate, and a candidate a leak.

    A candidate has at least `cosine` to a part of an item and holds at least `weight` of that part's
    TF-IDF weight. A leak keeps the share `kept` of the item's words in order, or `kept_with_answer` with the answer.
    """

    cosine: float = 0.4
    weight: float = 0.3
    kept: float = 0.7
    kept_with_answer: float = 0.6
    answer_kept: float = 0.8


@dataclass
class Item:
    item_id: object
    words: list[int]
    answer: list[int]
    masks: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.masks, self.answer_masks = _masks(self.words), _masks(self.answer)


def part_starts(n_words: int) -> list[int]:
    """First words of the parts of an item. Each part is as long as a passage, or the whole item if that is shorter."""
    last = max(0, n_words - 2 * STRIDE)
    return [*range(0, last, STRIDE), last]


def hashed_words(text: str | None) -> list[int]:
    """Hashes of the words of a text, in lower case."""
    for _, _, data, offsets in text_slices(pc.utf8_lower(pa.array([text], pa.string()))):
        starts, ends, _ = word_spans(data, offsets)
        return word_hashes(data, starts, ends).tolist()
    return []


def _masks(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for place, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Longest common subsequence of `words` and the `length` words behind `masks`, a bit for each."""
    full = (1 << length) - 1
    free = full
    for word in words:
        if mask := masks.get(word):
            match = free & mask
            free = ((free + match) | (free - match)) & full
    return length - free.bit_count()


def kept_together(item: Item, text: list[int]) -> float:
    """Largest share of the item's words that `text` keeps in order within one stretch.

    A stretch has SPREAD times the item's length, and one starts at every half of that length.
    Of a short item, a text keeps all words in a row or nothing.
    """
    n = len(item.words)
    if n < SHORT_ITEM:
        return float(any(text[k : k + n] == item.words for k in range(len(text) - n + 1)))
    stretches = (text[k : k + SPREAD * n] for k in range(0, max(1, len(text) - SPREAD * n + n // 2), n // 2))
    return max(common_subsequence(item.masks, n, stretch) for stretch in stretches) / n


def read_items(benchmark: DataFrame) -> list[Item]:
    """Benchmark items of one pass. The answer is the column `answer` if there is one, else the last sentence."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = []
    for row in benchmark.select("item_id", F.col("text").cast("string"), answer.cast("string").alias("answer")).collect():
        if words := hashed_words(row.text):
            last = _SENTENCE_END.split(row.text.strip())[-1]
            items.append(Item(row.item_id, words, hashed_words(row.answer or last)))
    return items


def document_frequencies(docs: DataFrame, words: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that hold each of the sorted `words`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(words), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for _, _, data, offsets in text_slices(pc.utf8_lower(batch.column(0))):
                starts, ends, before = word_spans(data, offsets)
                at, known = _known(word_hashes(data, starts, ends), words)
                row = np.searchsorted(before, at, "right") - 1
                total += np.bincount(np.unique(row * len(words) + known) % len(words), minlength=len(words))
        found = np.append(np.flatnonzero(total), -1)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.append(total[found[:-1]], rows))], ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {row.word: row.n for row in counted.collect()}
    return counts.get(-1, 0), np.array([counts.get(k, 0) for k in range(len(words))])


def _known(hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of those hashes that are in the sorted `words`, and where they are there."""
    low = np.zeros(1 << 16, bool)
    low[words & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(low[hashes & np.uint64(0xFFFF)])
    where = np.minimum(np.searchsorted(words, hashes[at]), len(words) - 1)
    same = words[where] == hashes[at]
    return at[same], where[same]


def latent_space(spark: SparkSession, vectors: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Projection (words x at most `rank`) onto the leading singular directions of the rows of `vectors`.

    Randomised range finder with one power iteration: tasks hold some rows each, and only their
    sums A'(A X) come back.
    """
    items, width = vectors.shape
    rank = min(rank, items, width)
    rows = spark.createDataFrame([(v.astype("<f4").tobytes(),) for v in vectors], "vector binary").repartition(max(1, items // 64))

    def product(basis: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<f4").reshape(-1, width)
                part = (own.T @ (own @ basis)).astype("<f4")
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["part"])

        parts = rows.mapInArrow(multiply, "part binary").toLocalIterator()
        return sum(np.frombuffer(p.part, "<f4").reshape(width, -1) for p in parts)

    basis = np.random.default_rng(0).standard_normal((width, rank)).astype("<f4")
    for _ in range(2):
        basis = np.linalg.qr(product(basis))[0].astype("<f4")
    small = basis.T @ product(basis)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return (basis @ turn[:, values > 1e-6 * values.max()]).astype("<f4")


@dataclass
class Index:
    """What a task needs for the search: sorted words, their weighted latent vectors, and the parts' items, unit vectors and lengths."""

    words: np.ndarray
    latent: np.ndarray
    items: list[Item]
    item_of: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray


def build_index(spark: SparkSession, docs: DataFrame, items: list[Item]) -> Index:
    words = np.unique(np.array([w for item in items for w in item.words], np.uint64))
    n_docs, frequency = document_frequencies(docs, words)
    place = {int(w): k for k, w in enumerate(words)}
    parts = [(n, item.words[k : k + 2 * STRIDE]) for n, item in enumerate(items) for k in part_starts(len(item.words))]
    own = [sorted({place[w] for w in part}, key=lambda k: frequency[k]) for _, part in parts]
    telling = {k for ks in own for n, k in enumerate(ks) if n < RAREST or frequency[k] <= COMMON * n_docs}
    chosen = np.array(sorted(telling))
    column = {k: n for n, k in enumerate(chosen)}
    weight = np.log((n_docs + 1) / (frequency[chosen] + 1)) + 0.01
    vectors = np.zeros((len(parts), len(chosen)), "<f4")
    for row, (_, part) in enumerate(parts):
        for w in part:
            if place[w] in column:
                vectors[row, column[place[w]]] += weight[column[place[w]]]
    projection = latent_space(spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    directions = vectors @ projection
    lengths = np.maximum(np.linalg.norm(directions, axis=1), 1e-9)
    latent = (weight[:, None] * projection).astype("<f4")
    return Index(words[chosen], latent, items, np.array([n for n, _ in parts]), directions / lengths[:, None], lengths)


def _passages_at_once(item: Item) -> int:
    """Neighbouring passages around which the text is compared with the item once: about a quarter of its length."""
    return max(1, len(item.words) // (4 * STRIDE))


def search(index: Index, rule: LeakRule, texts: pa.Array) -> Iterator[tuple[int, int, float, float, bool]]:
    """Leaks in a column of texts: row, item, cosine, share of the item kept in order, whether its answer is there."""
    for first, _, data, offsets in text_slices(pc.utf8_lower(texts), 1 << 18):
        starts, ends, before = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        at, known = _known(hashes, index.words)
        if not len(at):
            continue
        row = np.searchsorted(before, at, "right") - 1
        passages = np.concatenate([[0], np.cumsum(np.diff(before) // STRIDE + 2)])
        passage = passages[row] + (at - before[row]) // STRIDE + 1
        passage, known = np.concatenate([passage, passage - 1]), np.concatenate([known, known])
        order = np.argsort(passage, kind="stable")
        passage, cuts = np.unique(passage[order], return_index=True)
        vectors = np.add.reduceat(index.latent[known[order]], cuts, axis=0)
        along = vectors @ index.directions.T
        cosines = along / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        candidates: dict[tuple[int, int, int], float] = {}
        for p, part in zip(*np.nonzero((cosines >= rule.cosine) & (along >= rule.weight * index.lengths))):
            r = int(np.searchsorted(passages, passage[p], "right")) - 1
            i = int(index.item_of[part])
            place = (r, i, int(passage[p] - passages[r] - 1) // _passages_at_once(index.items[i]))
            candidates[place] = max(candidates.get(place, -1.0), float(cosines[p, part]))
        best: dict[tuple[int, int], tuple[float, float, bool]] = {}
        for (r, i, place), cosine in candidates.items():
            item = index.items[i]
            reach = _passages_at_once(item) * STRIDE
            begin = int(before[r]) + place * reach
            margin = max(STRIDE, len(item.words))
            near = hashes[max(int(before[r]), begin - margin) : min(int(before[r + 1]), begin + reach + STRIDE + margin)].tolist()
            answered = common_subsequence(item.answer_masks, len(item.answer), near) >= rule.answer_kept * len(item.answer)
            needed = rule.kept_with_answer if answered else rule.kept
            if common_subsequence(item.masks, len(item.words), near) < needed * len(item.words):
                continue
            if len(item.words) < BARE_ITEM and before[r + 1] - before[r] > len(item.words):
                continue
            kept = kept_together(item, near)
            if kept >= needed:
                found = (kept, cosine, answered)
                best[r, i] = max(best.get((r, i), found), found)
        for (r, i), (kept, cosine, answered) in best.items():
            yield first + r, i, cosine, kept, answered


def find_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """Benchmark items that documents contain, also reworded ones.

    Returns doc_id, item_id, cosine, kept (share of the item's words found close together and in
    order) and answer_found, a row for each leaking document and item. Null or blank texts match
    nothing. An item of fewer than 8 words is found only unchanged, one of fewer than 4 only as a whole text.
    """
    ship_code()
    spark = docs.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = "doc_id long, item long, cosine double, kept double, answer_found boolean"
    n_words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0d]+")), F.lit(0))
    n_parts = F.greatest(F.lit(1), F.ceil(n_words / STRIDE) - 1)
    passes = max(1, -(-(benchmark.agg(F.sum(n_parts)).first()[0] or 0) // PARTS_PER_PASS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = spark.createDataFrame([], f"doc_id long, item_id {item_type}, cosine double, kept double, answer_found boolean")
    for k in range(passes):
        items = read_items(benchmark.where(block == k))
        if not items:
            continue
        index = build_index(spark, docs, items)

        def hits(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(search(index, rule, batch.column(1)))
                ids = batch.column(0).take(pa.array([r for r, *_ in rows], pa.int64()))
                columns = list(zip(*[r[1:] for r in rows])) or [[]] * 4
                types = [pa.int64(), pa.float64(), pa.float64(), pa.bool_()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([ids, *arrays], ["doc_id", "item", "cosine", "kept", "answer_found"])

        names = spark.createDataFrame([(n, item.item_id) for n, item in enumerate(items)], f"item long, item_id {item_type}")
        leaks = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hits, schema)
        leaks = leaks.join(F.broadcast(names), "item")  # at most PARTS_PER_PASS rows, give or take the hash
        found = found.unionByName(leaks.select("doc_id", "item_id", "cosine", "kept", "answer_found"))
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the whole document table; see `find_leaks`."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item, unchanged."""
    keyed = docs.withColumn("_key", document_key())
    found = find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    leaks = saved(found.select(F.col("doc_id").alias("_key")).distinct(), "leaks")
    return keyed.join(leaks, "_key", "left_anti").select(*docs.columns)
