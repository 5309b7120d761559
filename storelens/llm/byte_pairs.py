"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

Every prefix of a byte string has one valid encoding, and so one valid last token. A token is valid
after a prefix exactly if merging would leave it side by side with that prefix's last token. So the
last tokens of all prefixes are found from left to right, each from earlier ones, without merging
anything. Kept as a table, they allow exact appends, and after an edit only the table near it changes.

Texts are first split by a pattern, and each match is encoded by itself. Matches repeat a lot, so tasks
remember their tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.remembered import Remembered
from storelens.llm.tables import read_table, ship_code

#: How a text is split before encoding; \s in its Unicode sense.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Characters of a text that are encoded at once.
SLICE_CHARS = 1 << 19
REMEMBERED_MATCHES = 200_000
REMEMBERED_PAIRS = 1 << 18


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks of tokens from lines of a token in Base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def decode(ids: bytes, texts: dict[int, bytes]) -> bytes:
    """The text of little-endian unsigned 32-bit ids."""
    return b"".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Vocabulary:
    """Tokens by rank, with what prefix encoding needs to know of them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.text = {rank: token for token, rank in ranks.items()}
        #: The two tokens that a token was merged from; single bytes have none.
        self.halves = {rank: halves for token, rank in ranks.items() if len(token) > 1 and (halves := self._halves(token))}
        #: Finds the tokens that end at each byte, longest first. Tokens that merging can't make are left out.
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) == 1 or rank in self.halves:
                self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()
        self.longest = max(map(len, ranks), default=1)
        self.stay_apart = lru_cache(REMEMBERED_PAIRS)(self._stay_apart)

    @classmethod
    def from_ranks_file(cls, content: bytes) -> Vocabulary:
        return cls(read_ranks(content))

    def _halves(self, token: bytes) -> tuple[int, int] | None:
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            merged = [self.ranks.get(a + b, len(self.ranks) + 256) for a, b in zip(parts, parts[1:])]
            at = merged.index(min(merged))
            if merged[at] >= self.ranks[token]:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging never joins anything across the border of two adjacent tokens.

        The merges beside the border are undone, latest first. At each moment the two tokens that
        touch it must not merge before the next merge takes one of them away. Of equal merges the left
        one comes first.
        """
        until = float("inf")
        while True:
            joined = self.ranks.get(self.text[left] + self.text[right])
            if joined is not None and joined < until:
                return False
            made_left = left if left in self.halves else -1
            made_right = right if right in self.halves else -1
            if made_left == made_right == -1:
                return True
            if made_left > made_right:
                until, left = left, self.halves[left][1]
            else:
                until, right = right + 1, self.halves[right][0]


class PrefixTokens:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        last, stay_apart = self.last, self.vocabulary.stay_apart
        first = max(0, len(last) - self.vocabulary.longest)
        for end, (token, size) in self.vocabulary.finder.iter(self.data[first:].decode("latin-1")):
            end += first
            if end == len(last) and (size > end or stay_apart(last[end - size], token)):
                last.append(token)
        if len(last) < len(self.data):
            raise ValueError(f"the vocabulary lacks the byte {self.data[len(last)]}")

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put `data` in the place of bytes `start` to `end`; returns how many prefixes were encoded anew.

        Behind the edit, once as many last tokens in a row are as before as the longest token has
        bytes, all later ones are too.
        """
        rest, before, longest = self.data[end:], self.last[end:], self.vocabulary.longest
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(data)
        for done in range(longest, len(rest) + longest, longest):
            self.append(rest[done - longest : done])
            if self.last[-longest:] == before[done - longest : done]:
                anew = len(self.last) - start
                self.data += rest[done:]
                self.last += before[done:]
                return anew
        return len(self.last) - start

    def tokens(self) -> list[int]:
        """The whole string's tokens, read from its end."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.text[found[-1]])
        return found[::-1]


class TextEncoder:
    """Encodes whole texts."""

    def __init__(self, vocabulary: Vocabulary):
        import regex

        self.vocabulary = vocabulary
        self.split = regex.compile(PATTERN).findall
        # A white space character after another character always starts a match, so a text can be cut there.
        self.border = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
        self.ids = Remembered(self._match_ids, REMEMBERED_MATCHES)

    def _match_ids(self, match: str) -> bytes:
        data = match.encode()
        whole = self.vocabulary.ranks.get(data)
        found = PrefixTokens(self.vocabulary, data).tokens() if whole is None else [whole]
        return np.array(found, "<u4").tobytes()

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids as little-endian unsigned 32-bit integers, in one run for each slice of the text."""
        start = 0
        while start < len(text) or start == 0:
            cut = self.border.search(text, start + SLICE_CHARS) if len(text) - start > SLICE_CHARS else None
            end = cut.start() if cut else len(text)
            yield b"".join(map(self.ids.__getitem__, self.split(text[start:end])))
            self.ids.trim()
            start = max(end, 1)


@lru_cache(maxsize=1)
def _encoder(ranks_file: bytes) -> TextEncoder:
    return TextEncoder(Vocabulary.from_ranks_file(ranks_file))


def _ranks_file(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every whole text: doc_id, place, ids.

    `ids` holds little-endian unsigned 32-bit integers. A text longer than about half a million
    characters has several rows, side by side, which `place` numbers from 0. A null or empty text has one row
    without ids. Repeated rows and null ids of documents are kept as they are.
    """
    ranks_file = _ranks_file(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_file)
        for batch in batches:
            doc_ids, places, ids, size = [], [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                for place, run in enumerate(encoder.encode(text.as_py() or "")):
                    doc_ids.append(doc_id.as_py())
                    places.append(place)
                    ids.append(run)
                    size += len(run)
                    if size > 8 * SLICE_CHARS:
                        yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(places, pa.int32()), pa.array(ids, pa.binary())], names)
                        doc_ids, places, ids, size = [], [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(places, pa.int32()), pa.array(ids, pa.binary())], names)

    ship_code()
    names = ["doc_id", "place", "ids"]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, place int, ids binary")


def token_digests(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document of `encode_texts`: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The first digest is of the decimal ids with a space between them, the second of the bytes that
    the ids decode to. Rows must come as `encode_texts` gives them.
    """
    ranks_file = _ranks_file(ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = {rank: token for token, rank in read_ranks(ranks_file).items()}
        decimals = {rank: b"%d " % rank for rank in texts}
        done: list[dict] = []
        doc_id = None
        n_tokens, ids_hash, text_hash, held = -1, None, None, b""

        def finished() -> dict:
            ids_hash.update(held[:-1])
            return {"doc_id": doc_id, "n_tokens": n_tokens, "ids_sha256": ids_hash.hexdigest(), "decoded_sha256": text_hash.hexdigest()}

        for batch in batches:
            for row_id, place, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if place == 0:
                    if ids_hash:
                        done.append(finished())
                    doc_id, n_tokens, ids_hash, text_hash, held = row_id, 0, hashlib.sha256(), hashlib.sha256(), b""
                ids_hash.update(held)
                held = b"".join(map(decimals.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                text_hash.update(decode(ids, texts))
                n_tokens += len(ids) // 4
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done = []
        if ids_hash:
            yield pa.RecordBatch.from_pylist([finished()], schema=schema)

    ship_code()
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every whole text of the document table, decode the ids and return the digests of both."""
    return token_digests(encode_texts(read_table(spark, folder, "documents")))
