"""Token ids of whole corpora in binary files, and back.

A folder holds files of shards.  A shard is a header, the ids of consecutive
documents one after the other, the places where documents end and the
documents' own ids.  Ids take two bytes where the vocabulary allows it.  Ends
and document ids are ascending, so both are Elias-Fano encoded: a reader maps
the file, asks for one document's place and reads just its ids.

The files lie in ascending order of document id, also across files.  Spark
writes and reads them, so the folder can be in any store that Spark reaches.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanwise.llm.elias_fano import EliasFano
from loanwise.llm.packing import BYTE_LETTERS, REMEMBERED_WORDS, Remembered
from loanwise.session import run_folder

END_ID = 0
# About this much text goes to one file, and about this many ids to one shard.
FILE_BYTES = 32_000_000
SHARD_IDS = 2_000_000
# How a byte-level BPE cuts a text before merging.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Mark, bytes per id, documents without an id, documents, ids, smallest document id.
HEADER = struct.Struct("<4sB3xIQQq")
MARK = b"TKF1"


class SpacedIds:
    """Token ids of whole texts, for a byte-level BPE that keeps white space.

    Such a tokenizer always cuts in front of a space that a word follows, so
    the ids of every word with its space are remembered.  Texts where white
    space follows a space, or with a control token, go through the tokenizer
    as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.words, self.parts = Remembered(self._word), Remembered(self._part)

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.kind == '<u2' else 'I'}", *ids)

    def _part(self, part: str) -> bytes:
        plain = part.isascii() and part.isprintable()
        letters = part.replace(" ", "Ġ") if plain else part.encode().decode("latin-1").translate(BYTE_LETTERS)
        return self.packed([token.id for token in self.merges.tokenize(letters)])

    def _word(self, word: str) -> bytes | None:
        """The ids of a space and ``word``; None where they depend on the text around them."""
        if not word or word[0].isspace() or "<|" in word:
            return None
        if word.isascii() or max(word) < "ɐ":
            if word.isalpha():
                return self._part(" " + word)
            if word[:-1].isalpha() and word[-1] in ".,;:!?":
                return self.words[word[:-1]] + self.parts[word[-1]]
            if word.replace("\n", "").isprintable():
                return b"".join(map(self.parts.__getitem__, PARTS.findall(" " + word)))
        return self.packed(self.tokenizer.encode(" " + word, add_special_tokens=False).ids)

    def ids(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian integers of type ``kind``."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.parts.clear()
        first, *words = (text or "").split(" ")
        try:
            rest = b"".join(map(self.words.__getitem__, words))
        except TypeError:  # Some word has no ids of its own.
            first, rest = text, b""
        if "<|" in first:
            first, rest = text, b""
        return self.packed(self.tokenizer.encode(first, add_special_tokens=False).ids) + rest


def write_shard(doc_ids: list[int | None], ids: list[bytes], kind: str) -> bytes:
    """One shard of documents in ascending order of id, those without an id first."""
    width = np.dtype(kind).itemsize
    named = np.array([d for d in doc_ids if d is not None], np.int64)
    first = int(named[0]) if len(named) else 0
    ends = np.cumsum([len(i) // width for i in ids])
    # The distance of two signed ids can need all 64 bits; unsigned arithmetic keeps it exact.
    away = named.view(np.uint64) - np.array([first], np.int64).view(np.uint64)
    return b"".join([HEADER.pack(MARK, width, len(ids) - len(named), len(ids), int(ends[-1]), first),
                     *ids, EliasFano.encode(ends), EliasFano.encode(away)])


class Shard:
    """One shard inside the bytes of a file, from position ``at``."""

    def __init__(self, data: bytes | memoryview, at: int = 0):
        mark, width, self.unnamed, self.count, size, self.first = HEADER.unpack_from(data, at)
        if mark != MARK:
            raise ValueError("not a token file, or one that is cut off")
        self.ids = np.frombuffer(data, f"<u{width}", size, at + HEADER.size)
        self.ends = EliasFano(data, at + HEADER.size + width * size)
        self.away = EliasFano(data, self.ends.end)
        self.end = self.away.end

    def document(self, i: int) -> np.ndarray:
        """The ids of the shard's document number ``i``, without reading any others."""
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]

    def doc_ids(self) -> list[int | None]:
        named = (self.away.all() + np.array([self.first], np.int64).view(np.uint64)).view(np.int64)
        return [None] * self.unnamed + named.tolist()


def shards_of(content: bytes) -> Iterator[Shard]:
    """The shards of one file; Spark ends each with a line break."""
    at = 0
    while at < len(content):
        yield (shard := Shard(content, at))
        at = shard.end + 1


def write_token_files(documents: DataFrame, folder: str, tokenizer: str) -> None:
    """Write the ids of every text, each document closed by ``END_ID``, to the new ``folder``.

    Reads ``doc_id`` and ``text``; a null text is empty.  Documents without an
    id come first.  Rows of one id are kept, in the order of their texts'
    hashes.  ``tokenizer`` is the path of a byte-level BPE's file.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = SpacedIds(tokenizer)
        end, doc_ids, ids, held = words.packed([END_ID]), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ids.append(words.ids(text) + end)
                held += len(ids[-1]) // len(end)
                if held >= SHARD_IDS:
                    yield pd.DataFrame({"shard": [write_shard(doc_ids, ids, words.kind)]})
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield pd.DataFrame({"shard": [write_shard(doc_ids, ids, words.kind)]})

    # As text, since a nullable long column would reach pandas as floating point.
    order = [F.col("number").asc_nulls_first(), "same"]
    (
        documents.select(F.col("doc_id").cast("long").alias("number"), F.xxhash64("text").alias("same"), "text")
        .repartitionByRange(1 + size // FILE_BYTES, *order).sortWithinPartitions(*order)
        .select(F.col("number").cast("string").alias("doc_id"), "text")
        .mapInPandas(encode, "shard binary")
        # The text writer copies a string's bytes unchanged.
        .select(F.col("shard").cast("string").alias("value")).write.text(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.  Only each file's number of ids
    reaches the driver.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"path": batch["path"], "ids": [sum(len(s.ids) for s in shards_of(c)) for c in batch["content"]]})

    found = files.mapInPandas(sizes, "path string, ids long").toPandas()
    found = found.iloc[found["path"].map(lambda p: int(re.search(r"part-(\d+)", p)[1])).argsort()]
    starts = dict(zip(found["path"], (found["ids"].cumsum() - found["ids"]).tolist(), strict=True))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                start = starts[path]
                for shard in shards_of(content):
                    ends = shard.ends.all().astype(np.int64)
                    begins = np.append(0, ends[:-1])
                    raw = shard.ids.astype("<u4").tobytes()
                    yield pd.DataFrame({
                        "doc_id": pd.array(shard.doc_ids(), "Int64"), "start": start + begins, "n_tokens": ends - begins,
                        "ids": [raw[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]})
                    start += len(shard.ids)

    return files.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files_query(spark: SparkSession, location: str) -> DataFrame:
    """Where every document lies in the written token files, and a checksum of its ids there."""
    folder = run_folder(spark, "token-files")
    documents = spark.read.parquet(f"{location}/documents.parquet")
    write_token_files(documents, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
