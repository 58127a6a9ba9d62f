"""Token operators against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import packing, token_cache, token_files
from tarmac.llm.tokens import PieceTokenizer, vocabulary
from tarmac.session import work_folder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for these tests: unusual white space, marks, letters and special strings.
TEXTS = ["", " ", "a", "  a  b", "It's here, isn't it. A,b C.d", "x<|endoftext|> y <|ENDOFTEXT|>", "\n\n a\n \n b   c\nD, e\nÉf.",
         "é é ß ẞ İ ª µ", "a\x1cb \x1c c d e", "1,2 3. x² ²,", "你好, \U0001f600.", "word " * 3000]


def ids_of(path: str, text: str | None) -> np.ndarray:
    return np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, dtype="<u4")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(99, None, None), (None, "no id", None), (3, TEXTS[3], "repeated")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_pieces_give_the_ids_of_the_whole_text(path):
    encoder = PieceTokenizer(vocabulary(path))
    for text in TEXTS + TEXTS:
        assert encoder.ids(text) == ids_of(path, text).tobytes(), text[:50]


def test_runs_of_marks_after_a_word_are_encoded_once():
    """Made-up words with the same marks after each: the library is asked for the marks, not for every word with them."""
    encoder, asked = PieceTokenizer(vocabulary(WORDS)), []
    encode = encoder._encode
    encoder._encode = lambda text: asked.append(text) or encode(text)
    text = "first " + " ".join(f"{word}{marks}" for marks in ("$$$", ",%%%", ".!!") for word in ("one", "Two", "thrée", "four4", "x|", "cafe\u0301"))
    assert encoder.ids(text) == ids_of(WORDS, text).tobytes()
    assert {"$$$", ",%%%", ".!!"} <= set(asked) and not any("one" in piece or "Two" in piece or "thrée" in piece for piece in asked)


def test_letters_that_grow_in_lower_case():
    """Every letter and digit of the first plane, before marks and inside words."""
    encoder, library = PieceTokenizer(vocabulary(WORDS)), Tokenizer.from_file(WORDS)
    letters = [chr(code) for code in range(0x10000) if chr(code).isalnum()]
    assert "\u0130" in letters
    texts = [f"x T{a}{b}. {b}, {a}y." for a, b in zip(letters, letters[1:])]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert encoder.ids(text) == np.array(expected.ids, "<u4").tobytes(), text


def test_counts_come_from_the_cache_the_second_time(spark, docs):
    cache = work_folder(spark, "test-cache")
    first = sorted(map(tuple, token_cache.count_tokens(docs, cache, BYTES).collect()), key=str)
    stored = spark.read.parquet(cache).count()
    assert stored == len({text or "" for _, text, _ in docs.collect()})
    assert sorted(map(tuple, token_cache.count_tokens(docs, cache, BYTES).collect()), key=str) == first
    assert spark.read.parquet(cache).count() == stored
    assert len(first) == docs.count()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    assert all((size, n) == (len(texts[doc].encode()), len(ids_of(BYTES, texts[doc]))) for doc, size, n in first)


def test_pieces_fill_sequences_without_gaps(spark, docs):
    rows = packing.pack_documents(docs, WORDS, window=64).toPandas()
    texts = {row.doc_id: row.text for row in docs.collect()}
    for row in rows[rows.doc_id.notna()].itertuples():
        ids = np.append(ids_of(WORDS, texts[row.doc_id]), 2).astype("<u4")
        assert row.doc_tokens == len(ids)
        assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 64
    assert rows.length.sum() == sum(len(ids_of(WORDS, row.text)) + 1 for row in docs.collect())


def test_the_tightest_window_is_chosen():
    windows, rooms = packing.OpenWindows(100), {}
    for length in np.random.default_rng(0).integers(1, 101, 2000).tolist():
        fitting = [room for room in rooms.values() if room >= length]
        window, offset = windows.place(length)
        assert 100 - offset == (min(fitting) if fitting else 100)
        rooms[window] = 100 - offset - length


def test_token_files_give_back_every_document(spark, docs):
    folder = token_files.write_token_files(docs, work_folder(spark, "test-files"), WORDS, end_id=2)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda row: row.start)
    at = 0
    for row, source in zip(rows, sorted(docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id)), strict=True):
        assert (row.doc_id, row.start) == (source.doc_id, at)
        assert bytes(row.ids) == np.append(ids_of(WORDS, source.text), 2).astype("<u4").tobytes()
        at += len(row.ids) // 4
    one, = token_files.read_token_files(spark, folder, doc_id=4).collect()
    assert bytes(one.ids) == next(bytes(row.ids) for row in rows if row.doc_id == 4)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert token_cache.count_tokens(none, work_folder(spark, "test-cache"), BYTES).count() == 0
    assert packing.pack_documents(none, WORDS).count() == 0
    folder = token_files.write_token_files(none, work_folder(spark, "test-files"), WORDS, end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_dictionary_is_not_taken_from_the_starts_of_texts_alone(spark):
    docs = spark.createDataFrame([(1, "start " * 10 + "later " * 1000)], "doc_id long, text string")
    found = np.frombuffer(token_files.train_dictionary(docs, WORDS, sample_chars=60), dtype="<u4")
    assert set(ids_of(WORDS, "later later")) & set(found)
