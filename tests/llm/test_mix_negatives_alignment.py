import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from terraloom.llm import source_mix, strassen
from terraloom.llm.hard_negatives import hard_negatives
from terraloom.llm.token_alignment import aligned_tokens

DOCS = "doc_id long, text string, source string, target string, size string"


def documents(spark, rows):
    """Documents with two more columns whose names clash with those of the results."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


# ---------------------------------------------------------------- mixing of sources

def test_mix_meets_targets_with_whole_copies(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.choice([1, 3, 9, 40, 400])),
             rng.choice(["a", "b", "b", "b", "b", None])) for i in range(1500)]
    rows += [(7001, "", "a"), (7002, None, "b"), (7003, " \t\n", None)]
    rows += [(7004, "the same row again", "b")] * 400
    got = source_mix.mix_sources(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    assert sorted(got) == sorted(source_mix.mix_sources(documents(spark, rows)).collect())
    words = sum(r.size for r in got)
    assert words == sum(len((t or "").split()) for _, t, _ in rows)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * words)
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        # one cut copy at most, all others are whole
        assert sum(r.taken != r.copies * r.size for r in own) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), ("d", 0)],
                                  "source string, size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # weights 3, 1, 2, 3 of 1665 words: a and b are full at 20 and 200, c takes the rest
    assert got == pytest.approx({"a": 20, "b": 200, "c": 1445, "d": 0})


def test_copies_keep_their_probability_on_average(spark):
    """Over many equal sources, long and short documents are repeated equally often."""
    rows = [(i, "w " * (50 if i % 4 else 5), f"s{i // 8:03}") for i in range(2400)]
    got = source_mix.mix_sources(documents(spark, rows), weights=(1,), most=3).collect()
    for size in (5, 50):
        own = [r.taken / r.size for r in got if r.size == size]
        assert abs(sum(own) / len(own) - 1.5) < 0.06


def test_mix_of_no_documents(spark):
    assert source_mix.mix_sources(documents(spark, [])).collect() == []


# ---------------------------------------------------------------- hard negatives

def test_strassen_is_exact():
    rng = np.random.default_rng(3)
    for shape in ((1, 1, 1), (17, 64, 33), (50, 70, 121), (40, 0, 40)):
        a = rng.integers(-300, 300, shape[:2])
        b = rng.integers(-300, 300, shape[1:])
        assert (strassen.product(a, b) == a @ b).all()
    large = rng.integers(-2 ** 29, 2 ** 29, (40, 40))
    want = np.array(large.tolist(), object) @ np.array(large.tolist(), object)
    assert (strassen.product(large, large) == want).all()


def brute_force(rows, every):
    known = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = (label, [math.floor(256 * x) for x in vector])
    for a in known:
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(known[a][1], v)) for i, (_, v) in known.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and known[i][0] == known[a][0]][:5]:
            fit = [i for i in order if known[i][0] != known[a][0]
                   and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            yield from ((a, p, k, n, score[p], score[n]) for k, n in enumerate(fit[:3], 1))


def test_hard_negatives_match_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([0, 0, 1, 2, None]), [rng.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(6)],
             "x") for i in range(-20, 300)]
    rows += [(1000, 1, None, "x"), (1001, 1, [1.0, None], "x"), (1002, 1, [float("nan")], "x"),
             (1003, 1, [float("inf")], "x"), (1004, 1, [], "x"), (1005, 0, [2.0, 1.0], "x"),
             (None, 1, [1.0], "x"), rows[0], rows[0]]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<float>, rank string")
    got = hard_negatives(vectors, "vec_id % 10 = 0").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, 10))
    assert hard_negatives(vectors, "vec_id = 5000").collect() == []
    assert hard_negatives(vectors.limit(0), "vec_id = 0").collect() == []


# ---------------------------------------------------------------- alignment of tokenizers

def test_alignment_of_small_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    texts = ["the cat and the hat", "the unbelievable hat", "the unbelievable hat", "Größe 中文 😀",
             "x" * 300, "word " * 60000]
    blank = ["", None, "a ▁ b"]
    rows = [(i, text, None) for i, text in enumerate(texts + blank)]
    got = sorted(aligned_tokens(documents(spark, rows)).collect())
    links = Counter()
    for row, text in zip(got, texts):
        ids = a.encode(" " + text).ids
        assert (row.n_a, row.n_b) == (len(ids), len(b.encode(text)))
        assert 0 < row.n_groups == row.n_links <= min(row.n_a, row.n_b)
        assert row.n_best <= row.n_links <= row.count_sum
        links[row.doc_id] = row.n_links
    assert got[1][1:] == got[2][1:]
    assert [tuple(r)[1:] for r in got[len(texts):]] == [(0, 0, 0, 0, 0, 0, "")] * len(blank)
    # 60,000 times the same word: all but the last space are one link with itself
    assert got[5].count_sum >= 59_999 ** 2
    assert aligned_tokens(documents(spark, [])).collect() == []


def test_counts_of_linked_pairs(spark):
    """Two words that both vocabularies know whole: counts follow by hand."""
    rows = [(1, "the the and", None), (2, "and", None)]
    got = {r.doc_id: r for r in aligned_tokens(documents(spark, rows)).collect()}
    assert (got[1].n_links, got[1].n_best, got[1].count_sum) == (3, 3, 2 + 2 + 2)
    assert (got[2].n_links, got[2].n_best, got[2].count_sum) == (1, 1, 2)
