"""Token alignment, fingerprints and hard negatives on small made-up inputs, against direct computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logwarden.llm.fingerprints import compare, entropy_levels, entropy_ranks, fingerprint, likeness
from logwarden.llm.hard_negatives import cells_by_bound, hard_negatives, labelled_vectors
from logwarden.llm.token_alignment import align_tokens, common_ends, default_model, with_link_counts
from logwarden.llm.vocabulary import default_file

WORDS = "the cat sat on a mat while rain fell over quiet hills and nobody minded much at all".split()
PROSE = " ".join(WORDS[(i * i + i // 7) % len(WORDS)] + (str(i) if i % 9 == 0 else "") for i in range(1200))
TEXTS = [None, "", " ", "Hello there, <|endoftext|> <s> world's", "é ß 😀😀\n\n\t x", "a▁b", "x" * 300, "  two  spaces ", "0aF9" * 90, PROSE, "Hello there, you", "Hello there, you"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "own") for i, t in enumerate(TEXTS)] + [(None, "x", 1, "own"), (3, "x", 1, "own")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_a int, pairs string")


def test_common_ends():
    rng = np.random.default_rng(1)
    for n, m in [(0, 0), (1, 5000), (3000, 900), (700, 700)]:
        a, b = (np.unique(rng.integers(0, 9000, size)) for size in (n, m))
        i, j = common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def direct_groups(text, left, right):
    """Groups of ids by the plain definition; the left ids' bytes are known from the text."""
    read = " " + text
    a = left.encode(read, add_special_tokens=False)
    b = right.encode(text)
    tokens = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [right.id_to_piece(i)]]
    if not text or b"".join(tokens) != read.encode():
        return [], [], []
    byte_of = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    byte_of |= {chr(256 + n): c for n, c in enumerate(c for c in range(256) if chr(c) not in byte_of)}
    ends_a = np.cumsum([len([byte_of[c] for c in left.id_to_token(i)]) for i in a.ids]).tolist()
    ends_b = np.cumsum([len(t) for t in tokens]).tolist()
    groups, shared = [], sorted(set(ends_a) & set(ends_b))
    for low, high in zip([0, *shared], shared):
        inside = lambda ids, ends: [i for i, end in zip(ids, ends) if low < end <= high]
        groups.append((inside(a.ids, ends_a), inside(b, ends_b)))
    return a.ids, b, groups


def test_alignment(docs):
    left, right = Tokenizer.from_file(default_file()), SentencePieceProcessor(model_file=default_model())
    left.encode_special_tokens = True
    aligned = align_tokens(docs, default_file(), default_model())
    got = with_link_counts(aligned, frequent=5).collect()
    assert len(got) == docs.count()
    want = {r.doc_id if r.text != "x" else "x": direct_groups(r.text or "", left, right) for r in docs.collect()}
    rows = [want["x" if r.groups == want_text(want["x"][2]) else r.doc_id] for r in got]
    counts = Counter(pair for _, _, groups in rows for pair in {(x, y) for a, b in groups for x in a for y in b})
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for row, (a, b, groups) in zip(got, rows):
        links = [(x, y) for p, q in groups for x in p for y in q]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.groups == want_text(groups)
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == best[x[0]] for x in links)


def want_text(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_alignment_of_an_empty_table(docs):
    assert with_link_counts(align_tokens(docs.limit(0), default_file(), default_model())).count() == 0


def test_entropy_levels():
    data = np.frombuffer((PROSE[:300] + "-" * 40).encode(), np.uint8)
    for level, at in zip(entropy_levels(data), range(len(data))):
        shares = np.array(list(Counter(data[at : at + 16].tolist()).values())) / 16
        assert abs(level - 1000 * -(shares * np.log2(shares)).sum() / 4) < 0.6


def test_fingerprints(docs):
    ranks = entropy_ranks(docs)
    assert sorted(ranks) == list(range(len(ranks)))
    edited = F.concat(F.substring("text", 1, 4000), F.lit("and then something else entirely came up. " * 50))
    printed = docs.filter("doc_id is not null and text != 'x' or text is null").select(
        "doc_id", fingerprint(F.col("text"), ranks).alias("a"), fingerprint(edited, ranks).alias("b")
    )
    found = {r.doc_id: r for r in printed.withColumn("near", likeness(F.col("a"), F.col("b"))).collect()}
    assert found[0].a == found[1].a == "" and all(found[i].a for i in range(2, len(TEXTS)))
    assert found[10].a == found[11].a
    assert 0.4 < found[9].near < 0.95
    assert compare(found[9].a, found[9].a) == 1 and compare(found[9].a, "") == 0 and compare("", "") == 1
    assert compare(found[9].a, found[8].a) < 0.1


def test_a_long_text_has_the_fingerprint_of_its_chunks(spark):
    # Longer than a chunk, so the runs at its borders must be picked as if there were none.
    text = " ".join(f"{WORDS[i % 17]}{i * 7919 % 10007}" for i in range(40_000))
    whole = spark.createDataFrame([(text,), ("before " + text,)], "text string")
    ranks = entropy_ranks(whole)
    a, b = (r[0] for r in whole.select(fingerprint(F.col("text"), ranks)).collect())
    assert compare(a, b) > 0.9


def test_cells_come_by_falling_bound():
    first, second = np.array([3.0, -np.inf, 5.0, 1.0]), np.array([0.5, 2.0])
    cells = list(cells_by_bound(first, second))
    assert [c[0] for c in cells] == sorted((a + b for a in (3, 5, 1) for b in (0.5, 2)), reverse=True)
    assert len({c[1:] for c in cells}) == 6


def test_anchors_stay_out_of_the_driver(spark, capsys):
    rows = [(i, [i / 8, 1.0], i % 3) for i in range(20)]
    vectors = labelled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long"))
    hard_negatives(vectors, vectors.filter("vec_id % 5 = 0")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_hard_negatives(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.3).tolist(), int(i % 6 // 2), 0) for i in range(700)]
    # Equal vectors, a repeated id, and rows that take no part.
    rows += [(i, rows[0][1], i % 3, 0) for i in range(700, 760)] + [(20, rows[1][1], 1, 0), (800, None, 1, 0), (801, [1.0, None], 1, 0), (802, [float("nan")] * 8, 1, 0)]
    rows += [(803, rows[2][1], None, 0), (804, [1.0, 2.0], 1, 0), (805, [1.0, 2.5], 1, 0), (806, [0.9, 2.0], 2, 0), (807, [], 1, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row_no int")
    vectors = labelled_vectors(table)
    got = hard_negatives(vectors, vectors.filter("vec_id % 20 = 0 or vec_id = 804"))

    whole = vectors.collect()
    want = []
    for anchor in whole:
        if anchor.vec_id % 20 and anchor.vec_id != 804:
            continue
        scored = [(-sum(x * y for x, y in zip(anchor.vector, r.vector)), r.vec_id, r) for r in whole if len(r.vector) == len(anchor.vector)]
        scored.sort(key=lambda s: s[:2])
        for p, positive, _ in [s for s in scored if s[2].label == anchor.label and s[2].row_no != anchor.row_no][:5]:
            inside = [s for s in scored if s[2].label != anchor.label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            want += [(anchor.vec_id, positive, n + 1, r.vec_id, -p, -s) for n, (s, _, r) in enumerate(inside)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100 and math.isfinite(want[0][4])
    nothing = vectors.limit(0)
    assert hard_negatives(nothing, nothing).count() == 0
