import random
from collections import Counter

import numpy as np

from citelens.llm import decontaminate as D


def items_of(rng, n=40):
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)]
    return [(i, " ".join(rng.choices(words, k=rng.randint(12, 60)))) for i in range(n)], words


def edited(rng, text, words):
    found = text.split()
    for _ in range(rng.randint(0, 3)):
        at = rng.randrange(len(found))
        found[at:at + rng.randint(0, 1)] = [rng.choice(words)]
    return " ".join(found)


def test_every_similar_window_is_found():
    rng = random.Random(2)
    items, words = items_of(rng)
    index, n_similar = D.ItemIndex(items), 0
    for _ in range(300):
        item, text = rng.choice(items)
        text = " ".join((*rng.choices(words, k=30), edited(rng, text, words), *rng.choices(words, k=30)))
        size = index.sizes[item]
        hashes = D.shingle_hashes(D.words_of(text), D.SHINGLE).tolist()
        best = max(index.similarity(item, hashes[i:i + size - 4])
                   for i in range(len(hashes) - size + 5))
        found = index.search(text)
        if best >= D.SIMILARITY:
            n_similar += 1
            assert abs(found[item][0] - best) < 1e-12
        else:
            assert item not in found
    assert n_similar > 50


def plain_similarity(a, b):
    a, b = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (a, b))
    return len(a & b) / len(a | b)


def test_items_that_share_text_are_found_like_others():
    rng = random.Random(8)
    words = items_of(rng)[1]
    passage = rng.choices(words, k=50)
    items = [(i, " ".join(passage + rng.choices(words, k=10))) for i in range(10)]
    items += [(10 + i, items[0][1]) for i in range(10)]
    index, n_similar = D.ItemIndex(items), 0
    for _ in range(200):
        text = rng.choice(items)[1].split()
        for at in rng.sample(range(60), rng.randint(1, 3)):
            text[at] = "edited"
        wanted = {i for i, item in items if plain_similarity(item.split(), text) >= 0.8}
        assert set(index.search(" ".join(text))) == wanted
        assert set(D.ItemIndex(items[:1]).search(" ".join(text))) == wanted & {0}
        n_similar += len(wanted)
    assert n_similar > 200


def test_repeated_shingles_weigh_as_often_as_they_occur():
    rng = random.Random(9)
    words = items_of(rng)[1]
    chant = rng.choices(words, k=6)
    item = chant * 5 + rng.choices(words, k=20)
    index, verdicts = D.ItemIndex([(1, " ".join(item))]), set()
    for n in range(6):
        text = chant * n + rng.choices(words, k=6 * (5 - n)) + item[30:]
        a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (item, text))
        similarity = (a & b).total() / (a | b).total()
        verdicts.add(similarity >= D.SIMILARITY)
        found = index.search(" ".join(text))
        assert found == ({0: (similarity, 0)} if similarity >= D.SIMILARITY else {})
    assert verdicts == {True, False}


def test_blocks_find_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(4)
    index = D.ItemIndex(items_of(random.Random(5))[0])
    for _ in range(500):
        item = int(rng.integers(len(index.ids)))
        flips = rng.choice(64, int(rng.integers(D.RADIUS + 1)), replace=False)
        near = index.prints[item] ^ sum(1 << int(b) for b in flips)
        assert any(item in index.blocks.get((index.sizes[item], block, value), ())
                   for block, value in enumerate(D.ItemIndex.cut(near)))


def test_documents_with_items(spark):
    rng = random.Random(6)
    items, words = items_of(rng)
    items += [(90, "tiny item"), (91, None), (92, ""), (90, "tiny item")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(80), f"{prose(9)} {items[3][1].upper()}", None, "", "a Tiny\nITEM here", items[7][1],
             items[3][1] + " " + items[5][1], prose(30000)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, item_id string")
    found = D.find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 3), (4, 90), (5, 7), (6, 3), (6, 5)}
    assert {r.first_word for r in found if r.doc_id == 1} == {9}
    assert [r.doc_id for r in D.drop_contaminated(docs, benchmark).collect()] == [0, 2, 3, 7]
    assert D.find_passages(docs, benchmark.limit(0)).collect() == []
    assert D.drop_contaminated(docs.limit(0), benchmark).collect() == []
