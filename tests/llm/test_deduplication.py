"""Exact, near and passage deduplication against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from logwarden.llm import near_dedup
from logwarden.llm.components import connected
from logwarden.llm.exact_dedup import exact_copies, without_exact_copies
from logwarden.llm.near_dedup import near_copies, without_near_copies
from logwarden.llm.passage_dedup import remove_repeated_passages
from logwarden.llm.superminhash import shingle_set, signature

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sample_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = draw.choices(vocabulary, k=60)
    base = draw.choices(vocabulary, k=150)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(30):
        rows.append((100 + i, " ".join(draw.choices(vocabulary, k=draw.randrange(1, 200)))))
    for i in range(25):
        edited = list(base)
        for _ in range(i // 4):
            edited[draw.randrange(len(edited))] = "edited"
        rows.append((200 + i, " ".join(edited)))
    for i in range(6):
        around = draw.choices(vocabulary, k=80)
        rows.append((300 + i, " ".join(around[:40] + passage[: 60 - i] + around[40:])))
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One"), (6, "a b"), (7, "ab"), (7, "ab"), (None, "a\tb"), (None, None)]
    rows += [(8, "é é " * 90), (9, "é é\r\n" * 90), (10, "x " * 5000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, n, "own", "own") for n, (i, t) in enumerate(sample_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, row_no long, bucket string, doc string").repartition(5)


def test_exact_copies(docs):
    rows = sample_texts()
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(plain(t), []).append((-len(t or ""), i is None, i or 0, i))
    expected = Counter(
        (i, min(groups[plain(t)])[3], len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest()) for i, t in rows
    )
    found = exact_copies(docs, bucket_keys=4).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert len({r.bucket for r in found}) > 4

    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def components(rows, words, percent):
    """Smallest linked id of every row, by comparing all pairs."""
    sets = []
    for _, t in rows:
        w = [x.lower() if x.isascii() else x for x in WORDS.findall(t or "")]
        n = min(words, len(w))
        sets.append({tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in set(root)}
    return Counter((i, len(s), least[r] if s else i) for (i, _), s, r in zip(rows, sets, root)), root, sets


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_copies(docs, words, percent):
    expected, _, _ = components(sample_texts(), words, percent)
    found = near_copies(docs, words=words, percent=percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_links_inside_a_family_of_similar_texts(spark):
    """Made-up texts from one template: most are just too different, so few links lead through any one text."""
    draw, rows = random.Random(0), []
    for i in range(200):
        text = [f"w{k}" for k in range(200)]
        for k in draw.sample(range(200), 4):
            text[k] = f"e{i}"
        rows.append((i, " ".join(text)))
    expected, root, _ = components(rows, 3, 85)
    assert 100 < len(set(root)) < 200
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), words=3, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_large_buckets_are_compared_in_parts(docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART_CLASSES", 4)
    expected, _, _ = components(sample_texts(), 3, 85)
    found = near_copies(docs, words=3, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_similar_sets():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 60, n)).astype(np.uint64) for n in draw.integers(1, 90, 40)]
    plain = [set(s.tolist()) for s in sets]
    expected = [[100 * len(a & b) >= 50 * len(a | b) for b in plain] for a in plain]
    assert near_dedup.similar_sets(sets, 50, columns=7).tolist() == expected


def test_one_document_of_each_near_group_stays(docs):
    _, root, sets = components(sample_texts(), 5, 80)
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r for r, s in zip(root, sets) if s}) + sum(not s for s in sets)


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(3)
    agree = []
    for _ in range(200):
        items = draw.integers(0, 2**63, 120).astype(np.uint64)
        agree.append((signature(items[:100], 80) == signature(items[20:], 80)).mean())
    assert abs(np.mean(agree) - 80 / 120) < 0.01
    # Plain MinHash with as many slots has a deviation of 0.053.
    assert np.std(agree) < 0.047
    assert len(shingle_set("A b", 3)) == 1 and not len(shingle_set(" ", 3))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (5, 5)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100, 102: 100}


@pytest.mark.parametrize("window", [35, 50])
def test_repeated_passages(docs, window):
    rows = sample_texts()
    texts = [WORDS.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[k : k + window]) for w in texts for k in range(len(w) - window + 1))
    expected = Counter()
    for (i, _), w in zip(rows, texts):
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        expected[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    found = remove_repeated_passages(docs, window).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found) == expected


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(empty).count() == near_copies(empty).count() == remove_repeated_passages(empty).count() == 0
