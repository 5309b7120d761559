"""Language identification by cross-parsing.

A suffix automaton per language recognises every substring of that language's labelled sample. A
text is parsed greedily into the longest phrases that an automaton knows. The language whose
sample explains the text with the fewest phrases, each weighed by the bits that point into the
sample, wins. Words are parsed one at a time, so the counts of a repeated word are computed once.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import read_table, ship_code

UNKNOWN = "und"
#: Words whose phrase counts a task remembers.
REMEMBERED_WORDS = 300_000
#: Bits in which the phrase count of one language is kept within a packed integer.
_FIELD = 48
_LETTERS = re.compile(r"[^\W\d_]+")
_RESULT = "struct<lang: string, score: double>"


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters."""
    return _LETTERS.findall(unicodedata.normalize("NFC", text).lower())


def suffix_automaton(text: str) -> dict:
    """Root of the automaton of all substrings of `text` that end at a space at the latest; a state maps a character to the next state."""
    states, links, lengths, last = [{}], [-1], [0], 0
    for ch in text:
        new = len(states)
        states.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and ch not in states[at]:
            states[at][ch] = new
            at = links[at]
        if at >= 0:
            known = states[at][ch]
            if lengths[at] + 1 < lengths[known]:
                clone = len(states)
                states.append(dict(states[known]))
                links.append(links[known])
                lengths.append(lengths[at] + 1)
                links[known] = clone
                while at >= 0 and states[at].get(ch) == known:
                    states[at][ch] = clone
                    at = links[at]
                known = clone
            links[new] = known
        last = 0 if ch == " " else new
    for state in states:
        for ch, to in state.items():
            state[ch] = states[to]
    return states[0]


def phrase_count(text: str, root: dict) -> int:
    """Phrases of the greedy parse; a character that the sample lacks is a phrase of its own."""
    phrases, state, unknown = 1, root, {}
    for ch in text:
        following = state.get(ch)
        if following is None:
            phrases += state is not root
            following = root.get(ch, unknown)
        state = following
    return phrases


class PhraseCounts(dict):
    """Word -> phrase counts under every language, packed into one integer so that sums stay cheap."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        # Words are parsed one at a time, so the order and the repeats of a sample's words add only states.
        self.roots = [suffix_automaton(" ".join(dict.fromkeys(text.split(" "))) + " ") for _, text in samples]

    def __missing__(self, word: str) -> int:
        has_letter = any(map(str.isalpha, word))  # the pattern of words lets number signs through
        packed = sum(phrase_count(word + " ", root) << (_FIELD * k) for k, root in enumerate(self.roots)) if has_letter else 0
        if len(self) < REMEMBERED_WORDS:
            self[word] = packed
        return packed


@lru_cache(maxsize=1)
def _phrase_counts(samples: tuple[tuple[str, str], ...]) -> PhraseCounts:
    return PhraseCounts(samples)


def best_language(text: str | None, samples: tuple[tuple[str, str], ...], counts: PhraseCounts) -> tuple[str, float]:
    words = words_of(text) if text else []
    if not words or not samples:
        return UNKNOWN, 0.0
    packed = sum(map(counts.__getitem__, words))
    if not packed:
        return UNKNOWN, 0.0
    bits = [
        ((packed >> (_FIELD * k)) & ((1 << _FIELD) - 1)) * math.log2(len(sample) + 2)
        for k, (_, sample) in enumerate(samples)
    ]
    least = min(bits)
    return samples[bits.index(least)][0], 1 / sum(2.0 ** max(least - b, -1000.0) for b in bits)


def learn_samples(
    labelled: DataFrame, chars_per_language: int = 60_000, rows_per_language: int = 500
) -> tuple[tuple[str, str], ...]:
    """A bounded random sample of text per language, from rows with `doc_id`, `text` and `lang`.

    Rows are drawn by a hash of their id until a language has `chars_per_language` characters or
    `rows_per_language` rows. Rows without a language or a letter teach nothing.
    """
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    drawn = (
        usable.select("doc_id", "lang", F.length("text").alias("size"))
        .withColumn("place", F.row_number().over(draw))
        .where(F.col("place") <= rows_per_language)
        .withColumn("before", F.sum("size").over(draw.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .where(F.col("before") < chars_per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    texts: dict[str, list[str]] = {}
    # At most `rows_per_language` ids for each language, so that no text is shuffled.
    for row in sorted(usable.join(F.broadcast(drawn), ["doc_id", "lang"]).select("lang", "doc_id", "text").collect()):
        texts.setdefault(row.lang, []).extend(words_of(row.text[:chars_per_language]))
    return tuple((lang, " ".join(words)[:chars_per_language] + " ") for lang, words in sorted(texts.items()))


def predict_language(text: Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """Struct of `lang` and `score` (0 to 1) for each text; `und` and 0 for null or without a letter."""

    ship_code()

    @F.arrow_udf(_RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _phrase_counts(samples)
        for texts in batches:
            found = [best_language(t.as_py(), samples, counts) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["lang", "score"],
            )
        _phrase_counts.cache_clear()  # the process goes on to other tasks, which need the memory

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, fixed by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out.

    Returns doc_id, held_out, lang_pred (a learned language, or `und`) and score. Repeated rows
    get a row each; a row without an id is never trained on.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    samples = learn_samples(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(F.col("text"), samples).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language was recognised, unchanged."""
    samples = learn_samples(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    found = F.col("_language.lang")
    return docs.withColumn("_language", predict_language(F.col("text"), samples)).where(found != UNKNOWN).drop("_language")
