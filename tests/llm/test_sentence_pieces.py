import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from citelens.llm import jobs
from citelens.llm import sentence_pieces as S

LETTERS = "     \n\t　▁aaabbeeinstTheqz.,'’é世界季殿\U0001f600\x00́<s>0x12﻿ \x85"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model():
    return S.PieceModel.load(jobs.tokenizer_file("piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(model, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(0, 60))) for _ in range(4000)]
    texts += [None, "", " ", "  ", "▁", "a ", "  a", "x" * 3000, " " * 4000 + "a", "ab" * 900, "\n" * 300,
              "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/", k=20000))]
    got = S.PieceEncoder(model).encode(pa.array(texts))
    assert got.to_pylist() == [library.encode(t or "") for t in texts]
    assert S.decode_ids(model, got).to_pylist() == [library.decode(ids) for ids in got.to_pylist()]


def test_decodes_ids_that_no_text_gives(model, library):
    rng = random.Random(6)
    lists = [[rng.choice((0, rng.randrange(3, 259), rng.randrange(259, 32000))) for _ in range(rng.randint(0, 9))]
             for _ in range(2000)] + [[1, 500, 2]]
    got = S.decode_ids(model, pa.array([*lists, None], pa.list_(pa.int32()))).to_pylist()
    assert got == [*map(library.decode, lists), None]


def test_words_are_finished_one_by_one_after_many_rounds(model, library, monkeypatch):
    monkeypatch.setattr(S, "MAX_ROUNDS", 1)
    texts = ["internationalisation of aaaaaaa", "    four spaces", "\U0001f600x"]
    assert S.PieceEncoder(model).encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_job_over_repeated_rows_and_other_columns(spark, model, library, tmp_path):
    rows = [(1, "one  two", "x", 7), (1, "one  two", "x", 7), (2, None, None, None), (None, "", "y", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, tokens string, n_tokens int").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = [tuple(r)[:2] for r in jobs.encode_sentence_pieces(spark, str(tmp_path)).collect()]
    n = len(library.encode("one  two"))
    assert sorted(got, key=str) == sorted([(1, n), (1, n), (2, 0), (None, 0)], key=str)


def test_no_rows(spark, model):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert S.decode_documents(S.encode_documents(none, model), model).collect() == []


def test_other_kinds_of_file_are_refused():
    with pytest.raises(Exception):
        S.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
