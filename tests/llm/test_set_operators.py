"""Duplicates, mixing and search against plain versions, on rows the tests build."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.llm import exact_dedup, metric_search, mixing, near_dup
from driftwatch.llm.components import connected_components


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(3)


def test_exact_duplicates(spark):
    texts = ["a b", "a  b", "a\n b", " a b", "", None, " ", "\t", "x" * 50_000, "x" * 50_000, "é", "é ", "A b"]
    docs = frame(spark, [(i * 3 % 13, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, kept string")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i * 3 % 13)
    expected = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in rows} == expected
    assert exact_dedup.exact_duplicates(docs.where("false")).count() == 0


def test_a_trie_out_of_memory_hands_on_subtrees_without_loss(spark):
    docs = frame(spark, [(i, f"text {i % 50} " * 20) for i in range(600)], "doc_id long, text string")
    rows = exact_dedup.distinct_texts(docs, trie_bytes=2000).collect()
    assert sorted((row.keep_id, row.group_size) for row in rows) == [(i, 12) for i in range(50)]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (201, 200)]
    found = {row.id: row.component for row in connected_components(frame(spark, links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200}


def plain_components(texts, words):
    sets = {}
    for i, text in texts.items():
        found = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(found[j : j + words]) for j in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("group", [1000, 20])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, group):
    """With small groups, nodes branch on and the large cluster is compared in blocks."""
    monkeypatch.setattr(near_dup, "GROUP", group)
    monkeypatch.setattr(near_dup, "LEADERS", group // 5)
    chosen = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)]
    bases = [chosen.choices(vocabulary, k=120) for _ in range(25)]
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "a b", 6: "A  B"}
    for i in range(7, 240):
        words = list(bases[0 if i % 3 == 0 else i % 25])
        for _ in range(chosen.randint(0, 9)):
            words[chosen.randrange(len(words))] = chosen.choice(vocabulary)
        texts[i] = " ".join(words)
    rows = near_dup.near_duplicates(frame(spark, list(texts.items()), "doc_id long, text string"), words=2).collect()
    assert {row.id: (row.n_shingles, row.component) for row in rows} == plain_components(texts, 2)
    assert all(row.kept == (row.id == row.component) for row in rows)


def test_pages_of_one_template_meet_few_others(spark, monkeypatch):
    """Pages that share a template, but few of them 80 %, are no pairs to compare."""
    monkeypatch.setattr(near_dup, "GROUP", 20)
    monkeypatch.setattr(near_dup, "LEADERS", 4)
    compared = []
    exact_links = near_dup.exact_links

    def counting(texts, *rest):
        compared.append(texts.count())
        return exact_links(texts, *rest)

    monkeypatch.setattr(near_dup, "exact_links", counting)
    template = " ".join(f"t{i}" for i in range(150))
    texts = {i: f"{template} " + " ".join(f"p{i // 2 if i < 40 else i}-{j}" for j in range(22 + i % 9 // 2 * 2)) for i in range(400)}
    rows = near_dup.near_duplicates(frame(spark, list(texts.items()), "doc_id long, text string"), words=2).collect()
    assert {row.id: (row.n_shingles, row.component) for row in rows} == plain_components(texts, 2)
    assert len(compared) == 2 and compared[1] < 2 * len(texts)


def test_near_duplicates_of_nothing(spark):
    assert near_dup.near_duplicates(frame(spark, [(1, "a")], "doc_id long, text string").where("false")).count() == 0


def test_mix_meets_targets(spark):
    chosen = random.Random(4)
    rows = [(i, None if i % 11 == 0 else f"s{min(i % 7, 3)}", "w " * chosen.randint(0, 40)) for i in range(3000)] + [(3000, "s9", None)]
    docs = frame(spark, rows, "doc_id long, source string, text string")
    sizes = mixing.document_sizes(docs).cache()
    plan = mixing.mix_plan(sizes)
    taken = mixing.copies(sizes, plan).collect()
    total, by_source = sum(row.size for row in taken), Counter()
    for row in taken:
        assert 0 <= row.copies <= 2
        by_source[row.source] += row.size * row.copies
    targets = {row.source: row.target for row in plan.collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(by_source[source] - target) <= 40 for source, target in targets.items())
    # Sources below their limit share by weight: 5, 2, 1, 5, ... in the order of their names.
    weights = dict(zip(["s0", "s1", "s2", "s3", "s9", None], [5, 2, 1, 5, 2, 1]))
    own = {row.source: row.source_size for row in taken}
    levels = {round(targets[s] / weights[s], 6) for s in targets if targets[s] < 2 * own[s] - 1e-6}
    assert len(levels) == 1
    assert all(2 * own[s] <= max(levels) * weights[s] + 1e-6 for s in targets if targets[s] >= 2 * own[s])
    assert [tuple(row) for row in mixing.copies(sizes, mixing.mix_plan(sizes)).orderBy("doc_id").collect()] == sorted(map(tuple, taken))


@pytest.mark.parametrize(("tree_rows", "sample_rows"), [(300, 1000), (40, 30), (40, 3)])
def test_top_k_equals_brute_force(spark, tree_rows, sample_rows):
    numbers = np.random.default_rng(1)
    vectors = numbers.normal(size=(700, 6))
    vectors[100:300] = vectors[100]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (950, [float("inf")] * 6)]
    table = frame(spark, rows + odd, "vec_id long, embedding array<double>")
    found = metric_search.top_k(table, table.where("vec_id % 50 = 0"), k=5, tree_rows=tree_rows, sample_rows=sample_rows).collect()
    whole = np.floor(256 * vectors).astype(int)
    expected = []
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        expected += [(query, place + 1, i, scores[i]) for place, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("least", [-np.inf, 0])
def test_pages_of_a_tree_give_the_best_rows(least):
    """Small pages, so that the tree has many levels; a third of the vectors are equal."""
    numbers = np.random.default_rng(3)
    vectors = np.floor(50 * numbers.normal(size=(900, 3)))
    vectors[200:500] = vectors[200]
    ids = numbers.permutation(900)
    tree = metric_search.MTree(ids, vectors, page=10, fanout=4)
    for row in range(0, 900, 7):
        scores = vectors @ vectors[row]
        order = [i for i in np.lexsort((ids, -scores)) if i != row and scores[i] >= least][:5]
        assert sorted(tree.search(vectors[row], 5, ids[row], least), key=lambda r: (-r[0], r[1])) == [(scores[i], ids[i]) for i in order]


def test_queries_skip_trees_that_hold_nothing_better():
    """Two far groups: the sampled scores of one exclude the other's ball."""
    vectors = np.array([[100.0, i] for i in range(20)] + [[-100.0, i] for i in range(20)])
    cells = metric_search.Cells(np.arange(40), vectors, 40)
    cells.measure([(cell, 1, 0.0) for cell in range(40)], 10)
    query = np.array([[100.0, 5.0]])
    least = cells.least_scores(np.array([5]), query, 5)
    assert least == sorted(vectors @ query[0], reverse=True)[4]
    assert list(np.flatnonzero(cells.reached(query, least)[0])) == [15, 16, 17, 18, 19]


def test_repeated_queries_and_rows_of_other_lengths(spark):
    rows = [(0, [1.0]), (0, [1.0]), (0, [2.0, 9.0, 9.0]), (1, [2.0, 1.0]), (2, [1.0]), (2, [1.0]), (3, [])]
    table = frame(spark, rows, "vec_id long, embedding array<double>")
    found = metric_search.top_k(table, table.where("vec_id = 0"), k=5).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 2 * 65536), (0, 2, 2, 65536), (0, 3, 2, 65536), (0, 4, 3, 0)]
    longer = frame(spark, [(9, [1.0, 1.0, 5.0, 7.0])], "vec_id long, embedding array<double>")
    assert metric_search.top_k(table.where("vec_id = 1"), longer, k=5).first()["score"] == 3 * 65536


def test_few_vectors_and_none(spark):
    table = frame(spark, [(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(row) for row in metric_search.top_k(table, table.where("vec_id = 0"), k=5).collect()] == [(0, 1, 1, 256 * 512)]
    assert metric_search.top_k(table.where("false"), table.where("false"), k=5).count() == 0


def test_words_counted_like_the_pattern(spark):
    rows = frame(spark, [(0, " a\tb\x0bc d "), (1, None), (2, "")], "doc_id long, text string")
    assert {row.doc_id: row.n for row in rows.select("doc_id", mixing.word_count(F.col("text")).alias("n")).collect()} == {0: 3, 1: 0, 2: 0}
