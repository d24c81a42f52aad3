"""Byte-level BPE against the tiktoken library, on texts made up for the test."""

import random

import pytest
import tiktoken

from termlog.llm import byte_bpe
from termlog.llm.tokens import tokenizer_path

PATH = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(tokenizer_path(PATH)),
                             special_tokens={})


def made_up_texts():
    pick = random.Random(3)
    letters = "aaabcdeé İßñ世界한 　\x1c\n\t'sS12٣.!<|>\U0001f600́"
    texts = ["".join(pick.choices(letters, k=pick.randrange(200))) for _ in range(300)]
    return [None, "", " ", "<|endoftext|>", "a" * 5000, "they'll 'S  x\n\n y  ", "word " * 20_000, *texts, *texts[:5]]


def test_ids_equal_the_library_and_decode_to_the_text(spark, reference):
    path, texts = tokenizer_path(PATH), made_up_texts()
    rows = spark.createDataFrame([(i % 250, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, key string")
    encoded = byte_bpe.encode_texts(rows, path)
    got = sorted((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in byte_bpe.decode_ids(encoded, path).collect())
    assert got == sorted((i % 250, tuple(reference.encode_ordinary(t or "")), (t or "").encode())
                         for i, t in enumerate(texts))
    assert byte_bpe.encode_texts(rows.limit(0), path).count() == 0


def test_long_texts_and_a_full_memory_change_nothing(monkeypatch, reference):
    for name, value in (("SEGMENT_CHARS", 50), ("SEGMENT_WORDS", 20), ("MOST_REMEMBERED", 100)):
        monkeypatch.setattr(byte_bpe, name, value)
    encoder = byte_bpe.TextEncoder(tokenizer_path(PATH))
    for text in made_up_texts()[4:]:
        ids, ends = encoder.encode([text, None, text])
        want = reference.encode_ordinary(text)
        assert ids.tolist() == want * 2 and ends.tolist() == [0, len(want), len(want), 2 * len(want)]
