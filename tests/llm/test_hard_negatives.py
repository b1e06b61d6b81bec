import numpy as np
import pytest

from citelens.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>"


def expected(rows, is_anchor):
    """Every anchor compared with every row in plain Python."""
    usable = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for i, label, v in filter(lambda r: is_anchor(r[0]), usable):
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable)
        for high, j in [(-s, j) for s, j, other in ranked if other == label and j != i][:5]:
            hard = [(-s, k) for s, k, other in ranked if other != label and 80 * high <= -100 * s <= 100 * high][:5]
            found += [(i, j, n, k, high, s) for n, (s, k) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("most", [5, 300, 10**6, 2**29])
def test_packed_scores_are_exact(most):
    rng = np.random.default_rng(most)
    anchors, rows = rng.integers(-most, most, (7, 13)), rng.integers(-most, most, (11, 13))
    assert (H.packed_scores(anchors, rows) == anchors @ rows.T).all()


def test_equals_comparing_all_rows(spark, monkeypatch):
    for name, size in (("ANCHORS_IN_BLOCK", 7), ("ROWS_IN_BLOCK", 90), ("ANCHORS_AT_ONCE", 3)):
        monkeypatch.setattr(H, name, size)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.3, (4, 6))
    rows = [(int(i), int(rng.integers(3)), (centres[rng.integers(4)] + rng.normal(0, 0.03, 6)).tolist())
            for i in range(400)]
    rows += [(500 + i, i % 3, [0.5] * 6) for i in range(60)]  # many ties
    rows += [(700, None, [0.1] * 6), (710, 1, None), (720, 1, [0.1, None]), (730, 1, [float("nan")] * 6),
             (740, 1, [float("inf")] * 6), (750, 1, [0.5, 0.5]), (760, 1, []), (770, 2, [0.0] * 6), (780, 9, [0.5] * 6)]
    table = H.whole_vectors(spark.createDataFrame(rows, SCHEMA))
    got = H.mine(table, table.where("id % 10 = 0")).collect()
    assert sorted(map(tuple, got)) == expected(rows, lambda i: i % 10 == 0) != []


def test_no_rows_and_no_anchors(spark):
    none = H.whole_vectors(spark.createDataFrame([], SCHEMA))
    some = H.whole_vectors(spark.createDataFrame([(1, 1, [1.0])], SCHEMA))
    assert H.mine(none, none).collect() == H.mine(some, none).collect() == H.mine(some, some).collect() == []
