import random

import pytest

from citelens.llm import repeated_text as R


def kept_by_search(texts):
    """The bytes that stay, by looking up every string of 100 bytes."""
    seen, result = set(), {}
    for doc_id, text in enumerate(texts):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - R.SPAN + 1):
            if text[i:i + R.SPAN] in seen:
                gone[i:i + R.SPAN] = b"\1" * R.SPAN
            seen.add(text[i:i + R.SPAN])
        result[doc_id] = bytes(b for b, g in zip(text, gone) if not g)
    return result


@pytest.mark.parametrize("common", [40_000, 2])
def test_bytes_match_a_search_of_every_string(docs, corpus, monkeypatch, common):
    monkeypatch.setattr(R, "COMMON", common)  # 2: nearly all groups take the way of common anchors
    exact = ["z" * 99, "y" * 100, "y" * 100, "ab" * 50, "q" + "ab" * 50, "w" * 101]
    texts = corpus + exact
    got = {r.doc_id: r for r in R.remove_repeats(docs(texts)).collect()}
    for doc_id, kept in kept_by_search(texts).items():
        assert bytes(got[doc_id].kept) == kept, doc_id
        assert got[doc_id].n_removed == got[doc_id].n_bytes - len(kept)


def test_merged_shards_hold_every_repeated_string():
    rng = random.Random(8)
    shared = [bytes(rng.choices(b"abc", k=130)) for _ in range(3)]
    pieces = [bytes(rng.choices(b"abc", k=20)) + rng.choice(shared) + bytes(rng.choices(b"abc", k=9))
              for _ in range(12)]
    pieces[3:5] = [b"", b"abc"]
    places, offset = {}, 0
    for piece in pieces:
        for i in range(len(piece) - R.SPAN + 1):
            places.setdefault(piece[i:i + R.SPAN], []).append(offset + i)
        offset += len(piece)
    at, block = R.merge_shards(pieces)
    intervals = {}
    for place, number in zip(at.tolist(), block.tolist()):
        intervals.setdefault(number, []).append(place)
    assert sorted(map(sorted, intervals.values())) == sorted(p for p in places.values() if len(p) > 1)


def test_empty_table(docs):
    assert R.remove_repeats(docs([None]).limit(0)).collect() == []
