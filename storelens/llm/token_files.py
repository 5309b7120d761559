"""Token-id files: whole documents as token ids, entropy-coded for parallel reading.

A file holds segments of about a million tokens in ascending document order. A segment carries
its document ids and lengths, one frequency table, and independently coded blocks with checkpoints
and checksums (see `rans`). Parquet is the container, so files can be in any store that Spark writes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm import rans
from storelens.llm.remembered import Remembered
from storelens.llm.tables import new_folder, read_table, ship_code

SEGMENT_TOKENS = 1 << 20
#: Pieces of text whose ids a task remembers, and as many again that were in use before.
REMEMBERED_PIECES = 200_000
#: Characters of a text that are encoded at once.
SLICE_CHARS = 1 << 20
#: The lower-case letters and the numbers up to the end of the Latin letters, which need no Unicode normalisation.
LETTERS, NUMBERS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
#: Cuts lower-case Latin text as the tokenizer does: letters, contractions, single digits and other signs.
PIECES = re.compile(f"[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{NUMBERS}]|[^\t-\r \x85\xa0{LETTERS}{NUMBERS}]+")
#: Text that only the tokenizer itself can cut: other scripts and special tokens.
NOT_LATIN = re.compile("[^\x00-\u024f]|<\\|")
_SEGMENT = """part int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>,
    frequencies binary, checkpoints array<binary>, payloads array<binary>, checksums array<long>"""
_IDS = "part int, doc_id long, start long, n_tokens long, ids binary"


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {**{byte: chr(byte) for byte in printable}, **{byte: chr(256 + k) for k, byte in enumerate(others)}}


class TokenIds:
    """Ids of texts as the tokenizer gives them.

    The tokenizer cuts a text into pieces and encodes each by itself. Pieces repeat a lot, so only new ones are
    encoded, by its model alone. A word with other than Latin letters or with a special token goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = byte_letters()
        self.pieces = Remembered(self._piece_ids, REMEMBERED_PIECES)
        self.words = Remembered(self._word_ids, REMEMBERED_PIECES)

    def _piece_ids(self, piece: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
        return np.array([token.id for token in tokens], "<u4").tobytes()

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode()
        if NOT_LATIN.search(text.lower()):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._latin_ids(text.lower())

    def _latin_ids(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers. Long texts are cut at spaces, which no piece spans."""
        found, start = [], 0
        while start < len(text):
            end = text.find(" ", start + SLICE_CHARS)
            part = text[start : end if end >= 0 else len(text)]
            start += len(part)
            lower = part.lower()
            if lower.isascii() and "<|" not in lower or not NOT_LATIN.search(lower):
                found.append(self._latin_ids(lower))
            else:
                found += map(self.words.__getitem__, part.encode().split())
            self.pieces.trim()
            self.words.trim()
        return b"".join(found)


@lru_cache(maxsize=1)
def _token_ids(tokenizer_json: str) -> TokenIds:
    return TokenIds(tokenizer_json)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode `text` of each row and write token files in ascending order of `doc_id` (nulls first)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids, part = _token_ids(tokenizer_json), TaskContext.get().partitionId()
        ids: list = []
        tokens: list[np.ndarray] = []
        first = size = 0

        def segment() -> pa.RecordBatch:
            coded = rans.encode(np.concatenate(tokens))
            row = {
                "part": part, "first_token": first, "n_tokens": coded.n_tokens, "doc_ids": ids, "lengths": [len(t) for t in tokens],
                "frequencies": coded.frequencies, "checkpoints": coded.checkpoints, "payloads": coded.payloads, "checksums": coded.checksums,
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(np.frombuffer(token_ids.encode(text.as_py() or "") + end, "<u4"))
                size += len(tokens[-1])
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    first, size, ids, tokens = first + size, 0, [], []
        if ids:
            yield segment()

    ship_code()
    binaries, longs = pa.list_(pa.binary()), pa.list_(pa.int64())
    schema = pa.schema(
        [("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", longs), ("lengths", longs)]
        + [("frequencies", pa.binary()), ("checkpoints", binaries), ("payloads", binaries), ("checksums", longs)]
    )
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _SEGMENT).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids.

    `ids` holds little-endian unsigned 32-bit integers. Segments decode independently.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                coded = [row[k] for k in ("n_tokens", "frequencies", "checkpoints", "payloads", "checksums")]
                ids = rans.decode(rans.Segment(*coded)).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ends), row["part"]), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["first_token"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids"],
                )

    ship_code()
    files = spark.read.schema(_SEGMENT).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = offsets.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return (
        files.mapInArrow(decode, _IDS)
        .join(F.broadcast(offsets), "part")  # one small row per file
        .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write `docs` as token files in the shared folder, read them back and describe each document.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32, all taken from the files. A
    null or blank text has the end id only. Rows that repeat an id stay, side by side.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = new_folder(spark, "tokens")
    write_tokens(docs, path, tokenizer_json, end_id)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of the whole document table; see `tokenize_documents`."""
    return tokenize_documents(spark, read_table(spark, folder, "documents"))


def tokenize_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pipeline's last step: token files of the documents that are left."""
    return tokenize_documents(spark, docs)
