import math
import random
from collections import Counter

import pytest

from citelens.llm import importance_sampling as I


def made_up(rng, n=1500):
    """Texts of which a quarter hold words that good texts never have."""
    words, rude = [f"w{i}" for i in range(300)], ["grr", "bah", "ugh"]
    rows, labels = [], []
    for i in range(n):
        bad = rng.random() < 0.25
        text = rng.choices(words, k=rng.randint(30, 90)) + (rng.choices(rude, k=4) if bad else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), bad))
        if i % 2:
            labels.append((i, int(not bad), 0))
    return rows, labels


def test_the_sample_leaves_out_what_the_target_never_says(spark):
    rows, labels = made_up(random.Random(5))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    sample = {r.doc_id for r in I.resample(docs, marks).collect()}
    assert len(sample) == round(len(rows) * sum(q for _, q, _ in labels) / len(labels))
    held_out = [(i in sample, bad) for i, _, bad in rows if i % 2 == 0]
    assert sum(kept != bad for kept, bad in held_out) / len(held_out) > 0.9
    assert sample == {r.doc_id for r in I.resample(docs, marks).collect()}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (3, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1, None), (9, None, 1)], "doc_id long, quality int, toxic int")
    assert I.resample(docs, labels, share=1.0).count() == 4
    assert I.resample(docs, labels.limit(0), share=0.5).count() == 2
    assert I.resample(docs.limit(0), labels).collect() == []


def grams(text):
    words = (text or "").split()
    return words + list(zip(words, words[1:]))


def test_weights_and_sample_equal_plain_counts(spark):
    rng = random.Random(8)
    rows, labels = made_up(rng, 400)
    rows = [(i, " ".join(w for w in text.split() if len(w) < 3 or w in ("grr", "bah", "ugh"))) for i, text, _ in rows]
    rows += [(9001, None), (9002, ""), (9003, "w1 grr " * 30_000), rows[5], rows[5], rows[6]]
    good = {i for i, quality, _ in labels if quality}
    everything, target = Counter(), Counter()
    for i, text in rows:
        everything.update(grams(text))
        target.update(grams(text) if i in good else ())
    share, ratio = target.total() / everything.total(), {}
    for gram, n in everything.items():
        expected = n * share
        if abs(target[gram] - expected) >= I.EVIDENCE * math.sqrt(expected + 1):
            ratio[gram] = math.log((target[gram] + I.SMOOTHING) / (expected + I.SMOOTHING))
    assert len(ratio) > 3
    # Columns named like the operator's own do no harm.
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, target int, place string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = I.resample(docs, marks, share=1.0).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows)
    texts = dict(rows)
    for r in found:
        assert r.log_weight == pytest.approx(sum(ratio.get(g, 0) for g in grams(texts[r.doc_id])), rel=1e-4, abs=1e-4)
    ordered = sorted((r.sample_key for r in found), reverse=True)
    sample = [r.sample_key for r in I.resample(docs, marks, share=0.3).collect()]
    assert sorted(sample, reverse=True) == ordered[:len(sample)]
    assert abs(len(sample) - 0.3 * len(rows)) <= 2


def test_the_model_grows_with_its_target():
    assert I.model_size(0) == I.model_size(1000) == 1 << 20
    assert I.model_size(50_000_000) == 1 << 22
