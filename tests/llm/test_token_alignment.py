import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citelens.llm import jobs
from citelens.llm import token_alignment as T
from citelens.llm.token_files import BYTE_CHARS

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def spans(sizes):
    ends = [sum(sizes[:i + 1]) for i in range(len(sizes))]
    return list(zip([0, *ends], ends))


def expected(rows):
    """Every overlap found by comparing all tokens, counted in plain Python."""
    first, second = Tokenizer.from_file(jobs.tokenizer_file(FILES[0])), SentencePieceProcessor(
        model_file=jobs.tokenizer_file(FILES[1]))
    first.encode_special_tokens = True
    plain = {chr(c): b for b, c in BYTE_CHARS.items()}
    shapes, links, n_docs = {}, {}, Counter()
    for doc_id, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(plain.get(c, ord(c) % 256) for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            shapes[doc_id], links[doc_id] = (0, 0, 0, 0, ""), []
            continue
        a_spans, b_spans = spans([len(x) for x in a_bytes]), spans([len(x) for x in b_bytes])
        links[doc_id] = [(x, y) for x, (i, j) in zip(a, a_spans) for y, (k, m) in zip(b, b_spans) if i < m and k < j]
        shared = sorted({j for _, j in a_spans} & {j for _, j in b_spans})
        inside = lambda ids, places, lo, hi: ",".join(str(x) for x, (i, j) in zip(ids, places) if lo <= i and j <= hi)
        groups = ";".join(f"{inside(a, a_spans, lo, hi)}|{inside(b, b_spans, lo, hi)}"
                          for lo, hi in zip([0, *shared], shared))
        shapes[doc_id] = len(a), len(b), len(shared), len(links[doc_id]), groups
        n_docs.update(set(links[doc_id]))
    best = defaultdict(int)
    for (a, _), n in n_docs.items():
        best[a] = max(best[a], n)
    return {d: (*shape[:4], sum(n_docs[x] == best[x[0]] for x in links[d]), sum(n_docs[x] for x in links[d]), shape[4])
            for d, shape in shapes.items()}


@pytest.fixture
def align(spark):
    def run(rows, schema="doc_id long, text string"):
        found = T.align_documents(spark.createDataFrame(rows, schema), *map(jobs.tokenizer_file, FILES)).collect()
        return [(r[0], tuple(r[1:])) for r in found]
    return run


def test_equals_comparing_all_tokens(align, monkeypatch):
    monkeypatch.setattr(T, "PORTION_BYTES", 500)
    rng = random.Random(3)
    letters = "     \n\t　aaabbeeinstTheqz.,'’é世界季殿\U0001f600\x00́<|endoftext|>0x12﻿ \x85"
    rows = [(i, "".join(rng.choices(letters, k=rng.randint(0, 60)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, " "), (903, "<|endoftext|> it's"), (904, "x" * 900), (905, "a▁b"),
             *((i, "the same text in many documents") for i in range(1000, 1100))]
    assert dict(align(rows)) == expected(rows)


def test_repeated_rows_count_as_documents(align):
    got = align([(1, "one", "x", 2), (1, "one", "x", 2), (None, "one", None, None)],
                "doc_id long, text string, groups string, n_a int")
    assert sorted(map(repr, got)) == sorted(map(repr, [(i, got[0][1]) for i in (1, 1, None)]))
    assert got[0][1][5] == 3 * got[0][1][3] > 0


def test_no_rows(align):
    assert align([]) == []
