import os
import string
import zlib
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from citelens.llm import jobs
from citelens.llm import token_files as T

ODD = [
    "Don't stop.", "ΣΑΣ ΟΔΟΣ, ΑΣ.", "İstanbul İ.", "<|endoftext|> a<|endoftext|>b, <|startoftext|>",
    "élé x́ a b.", "ǅ ß ẞ. ﬁ, ª º", "x\x1cy\x1fz q　r.", " . , ..,",
    "'s 't, we'll, we'LL. 12,000.50", "日本語テキスト。 中文,", "한국어, 한국어", "𝔸𝔹𝕔 Å Ω ⅷ Ⓐ.", "क़ क़,"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [T.END_ID]


def test_word_by_word_encoding_equals_whole_texts(tokenizer, corpus):
    texts = corpus + ODD
    got = T.encode_texts(pa.array(texts), T.WordIds(tokenizer), T.END_ID).to_pylist()
    assert got == [ids_of(tokenizer, text) for text in texts]


def test_punctuation_after_words(tokenizer):
    marks = [*string.punctuation, "###", "'\"", ".'", "|>", "...)"]
    text = " ".join(word + mark for mark in marks for word in ("Word", "été", "ΟΔΟΣ", "it's", "7"))
    assert T.encode_texts(pa.array([text]), T.WordIds(tokenizer), T.END_ID).to_pylist() == [ids_of(tokenizer, text)]


def test_spellings_of_a_word_are_encoded_once(tokenizer):
    asked = []

    def tokenize(word):
        asked.append(word)
        return tokenizer.model.tokenize(word)

    words = T.WordIds(SimpleNamespace(model=SimpleNamespace(tokenize=tokenize), encode=tokenizer.encode))
    text = "Reading, reading; READING reading... (reading"
    assert T.encode_texts(pa.array([text]), words, T.END_ID).to_pylist() == [ids_of(tokenizer, text)]
    assert asked == ["reading"]


def test_files_round_trip_in_order(spark, docs, corpus, tokenizer, tokenizer_path):
    texts = corpus + ODD
    path = T.write_tokens(docs(texts), tokenizer_path)
    wanted = [ids_of(tokenizer, text) for text in texts]
    assert {r.doc_id: r.tokens for r in T.read_tokens(spark, path).collect()} == dict(enumerate(wanted))
    index = T.token_index(spark, path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in index] == list(map(len, wanted))
    assert [r.start for r in index] == [0, *accumulate(map(len, wanted))][:-1]
    assert [r.ids_crc32 for r in index] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in wanted]
    plan = T.read_tokens(spark, path).filter("doc_id = 7")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,7)" in plan


def test_repeated_ids_and_empty_tables(spark, tokenizer_path):
    rows = [(5, "b c"), (5, "b c"), (None, "a"), (1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    index = T.token_index(spark, T.write_tokens(table, tokenizer_path)).collect()
    assert sorted((r.start, r.n_tokens) for r in index) == [(0, 2), (2, 1), (3, 3), (6, 3)]
    assert T.token_index(spark, T.write_tokens(table.limit(0), tokenizer_path)).collect() == []


def test_files_follow_their_ids_and_not_their_names(spark, docs, tmp_path):
    """Spark pads part numbers to five digits, so the name of part 100000 sorts before that of part 99999."""
    whole = T.write_tokens(docs(["one two three", "four", "five six"]).coalesce(1), jobs.default_tokenizer())
    rows = T.read_tokens(spark, whole)
    (tmp_path / "both").mkdir()
    for name, which in (("part-99999", "doc_id < 2"), ("part-100000", "doc_id = 2")):
        rows.where(which).coalesce(1).write.orc(f"{tmp_path}/{name}")
        part, = (tmp_path / name).glob("part-*.orc")
        part.rename(tmp_path / "both" / f"{name}.orc")
    found = [sorted(map(tuple, T.token_index(spark, path).collect())) for path in (whole, f"{tmp_path}/both")]
    assert found[0] == found[1]
