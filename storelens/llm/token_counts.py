"""Exact token counts of a unigram tokenizer, without producing its tokens.

The Aho-Corasick automaton of the vocabulary lists every piece that ends at each character.
Dynamic programming carries the best score and the piece count of the best path up to there. Ties
and unknown characters follow the `tokenizers` library: the longest piece wins a tie, an
unknown character scores 10 below the least likely piece, and neighbouring unknowns are one token.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import read_table, ship_code

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose token counts a task remembers.
REMEMBERED_WORDS = 400_000
#: Maximal runs without Unicode white space.
_WORDS = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

Vocabulary = tuple[tuple[str, float], ...]


def ranked_vocabulary(model_file: str) -> Vocabulary:
    """Ordinary pieces of a SentencePiece file with log probabilities by Zipf's law over their ranks.

    A merge-based file stores ranks only, which is all that the law needs.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return tuple((piece, -math.log(rank + 1) - total) for rank, piece in enumerate(pieces))


class TokenCounts(dict):
    """Word -> number of tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY if vocabulary else -UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        count = self.count(WORD_START + word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of the best path through `text`."""
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        if len(self.pieces):
            for end, piece in self.pieces.iter(text):
                ending[end].append(piece)
        scores, counts, after_unknown = [0.0], [0], [False]
        for end, pieces in enumerate(ending, 1):
            best, count, unknown, single = -math.inf, 0, False, False
            for length, score in sorted(pieces, reverse=True):
                single |= length == 1
                if (candidate := scores[end - length] + score) > best:
                    best, count = candidate, counts[end - length] + 1
            if not single and (candidate := scores[-1] + self.unknown) > best:
                best, count, unknown = candidate, counts[-1] + (not after_unknown[-1]), True
            scores.append(best)
            counts.append(count)
            after_unknown.append(unknown)
        return counts[-1]


@lru_cache(maxsize=1)
def _token_counts(vocabulary: Vocabulary) -> TokenCounts:
    return TokenCounts(vocabulary)


def count_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """Struct of `words` and `tokens` of each text; both 0 for a null or blank text."""

    ship_code()

    @F.arrow_udf("struct<words: long, tokens: long>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _token_counts(vocabulary)
        for texts in batches:
            words, tokens = [], []
            for text in texts:
                found = _WORDS.findall(text.as_py() or "")
                words.append(len(found))
                tokens.append(sum(map(known.__getitem__, found)))
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["words", "tokens"])

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document: doc_id, n_words, n_tokens. One row per input row."""
    vocabulary = ranked_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", count_tokens(F.col("text"), vocabulary).alias("found")).select(
        "doc_id", F.col("found.words").alias("n_words"), F.col("found.tokens").alias("n_tokens")
    )
