"""Byte-level BPE: texts to token ids and back, over Arrow batches.

The rank file lists each token's bytes with its id. Bytes are mapped to printable
characters so that the ``tokenizers`` BPE model can merge them; the character offsets it
reports are then byte offsets in the piece. Each piece of the split pattern is encoded by
itself, and pieces that recur in a task are encoded once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from quotewin.llm.texts import slices
from quotewin.sources.tables import read_table

#: The vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces remembered by a task before it starts anew; bounds its memory.
REMEMBERED = 600_000
RANK_FILE = "byte_bpe_50k.tiktoken"


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where Latin-1 prints it, else the next
    one from U+0100 on."""
    spare = iter(range(256, 512))
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.characters = dict(enumerate(byte_characters()))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        merges = [
            (self._mapped(t[:i]), self._mapped(t[i:]))
            for t in self.tokens for i in range(len(t) - 1, 0, -1) if t[:i] in ranks and t[i:] in ranks
        ]
        self.model = Tokenizer(models.BPE(vocab={self._mapped(t): r for t, r in ranks.items()}, merges=merges))
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()  # no byte maps to white space
        self.lengths = np.array([len(t) for t in self.tokens])
        self.pieces = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}

    def _mapped(self, data: bytes) -> str:
        return data.decode("latin-1").translate(self.characters)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        found = [self.pieces.findall(text) for text in texts]
        new = [p for p in {p for pieces in found for p in pieces} if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list({p for pieces in found for p in pieces})
        for start in range(0, len(new), 20_000):
            self._learn(new[start : start + 20_000])
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in found]

    def _learn(self, pieces: list[str]) -> None:
        """Encodes distinct pieces in a few calls and remembers each one's ids. Byte
        lengths tell where a piece's ids end."""
        data = [p.encode() for p in pieces]
        rows = [" ".join(map(self._mapped, data[i : i + 500])) for i in range(0, len(data), 500)]
        ids = np.concatenate([np.array(coded.ids, "<u4") for coded in self.model.encode_batch_fast(rows)])
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(d) for d in data])) + 1
        packed, start = ids.tobytes(), 0
        for piece, end in zip(pieces, (4 * ends).tolist()):
            self.known[piece] = packed[start:end]
            start = end

    def offsets(self, text: str) -> list[tuple[int, int, int]]:
        """Id, first byte and end byte of each token of a text."""
        spans, start = [], 0
        for piece in self.pieces.findall(text):
            data = piece.encode()
            coded = self.model.encode(self._mapped(data))
            spans += [(i, start + a, start + b) for i, (a, b) in zip(coded.ids, coded.offsets)]
            start += len(data)
        return spans

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for. A character may be split between tokens, so
        only the bytes of whole texts are sure to be valid UTF-8."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteBpe:
    """One codec for each rank file in a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(rank_file)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A rank file's content, from the given folder or the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` (packed little-endian 32-bit) of every document. Null and
    empty texts have no ids; strings of special tokens are ordinary text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for part in slices(batches, "text"):
            ids = own.encode([text or "" for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``data``, the UTF-8 bytes that ``ids`` stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                data = [own.decode(ids or b"") for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, data binary")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from
    them, to compare stored shards by."""
    ranks = read_ranks(tokenizer_dir)
    return decode(encode(read_table(spark, tables_dir, "documents"), ranks), ranks).select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"),
    )
