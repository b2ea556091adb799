"""Token files: what is written is read back, document by document."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanwise.llm import token_files
from loanwise.llm.elias_fano import EliasFano
from loanwise.llm.token_files import Shard, SpacedIds, read_token_files, shards_of, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**64 - 1)), max_size=200))
def test_ascending_numbers_are_read_back(values):
    values = sorted(values)
    numbers = EliasFano(b"..." + EliasFano.encode(np.array(values, np.uint64)), 3)
    assert numbers.all().tolist() == values
    assert [numbers[i] for i in range(len(numbers))] == values


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    assert len(EliasFano.encode(ends)) < 10_000 * 13 / 8


def test_ids_equal_the_tokenizers_own():
    words, tokenizer, r = SpacedIds(PATH), Tokenizer.from_file(PATH), random.Random(1)
    pieces = ["a", "B", "'s", "it's", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "é", "ß", "漢", "1", "²", "-", "...",
              "<|endoftext|>", "<|", "😀", "́", "ǅ", "ʰ", "\xad", "ª", "_", "'", "."]
    for _ in range(5000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(0, 9)))
        assert words.ids(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, words.kind).tobytes(), text


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 20_000)
    texts = [None, "", "Some words.", "ab " * 30_000, "é漢 <|endoftext|>", "Some words."] + [f"text {i}" * (i % 9) for i in range(300)]
    rows = [(i * 37 % 306 - 9, t, "extra", 0) for i, t in enumerate(texts)]
    rows += [rows[7], (2**63 - 1, "last", "", 0), (-2**63, "first", "", 0), (None, "no id", "", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, start long")
    write_token_files(documents, f"{scratch}/files", PATH)
    found = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    order = [r.doc_id for r in found]
    assert order[0] is None and order[1:] == sorted(r[0] for r in rows if r[0] is not None)
    tokenizer, at = Tokenizer.from_file(PATH), 0
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    for r in found:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, wanted[r.doc_id])
        at += r.n_tokens
    files = spark.read.format("binaryFile").load(f"{scratch}/files").collect()
    assert len(files) > 3
    shard = next(shards_of(bytes(files[0].content)))
    assert isinstance(shard, Shard) and shard.document(shard.count - 1)[-1] == 0
    write_token_files(documents.limit(0), f"{scratch}/none", PATH)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
