import random

import pytest

from citelens.llm import near_duplicates as N
from citelens.llm.components import connected_components


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent, group_rows", [(3, 85, 4000), (5, 80, 4000), (3, 85, 3)])
def test_groups_match_all_pairs(docs, corpus, monkeypatch, size, percent, group_rows):
    monkeypatch.setattr(N, "GROUP_ROWS", group_rows)  # 3: groups are cut into blocks
    sets = [shingles(text, size) for text in corpus]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    wanted = smallest_reachable(range(len(corpus)), links)
    got = N.near_duplicates(docs(corpus), size, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == wanted
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}


def test_one_document_of_each_group_stays(spark):
    # Made-up rows whose extra columns are named like those the operator works with.
    text = "one two three four five six seven eight nine ten"
    rows = [(4, text, 7, None), (2, text.upper(), 8, b"x"), (9, "other words stand here alone", 9, None),
            (5, None, None, None), (6, None, 1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id long, set_id binary")
    kept = N.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 6, 9]
    assert N.drop_near_duplicates(table.limit(0)).collect() == []


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(9)
    path = list(range(100, 160))
    rng.shuffle(path)
    links = [*zip(path, path[1:]), *((7, i) for i in range(8, 40)), (50, 51), (51, 50), (60, 60)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    links = [(a, b) for a, b in links if a != b]
    nodes = {n for link in links for n in link}
    assert {r.node: r.component for r in got} == smallest_reachable(nodes, links)
    assert len(got) == len(nodes)
