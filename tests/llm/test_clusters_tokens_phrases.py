"""Vector clusters, byte-pair tokens and phrases against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import tiktoken

from slotlog.llm import queries
from slotlog.llm.byte_pairs import WORD_PATTERN, BytePairs, read_ranks
from slotlog.llm.centroids import PivotSearch, _distances, cluster_vectors
from slotlog.llm.collocations import collocations, sorted_runs

VECTORS = "vec_id long, embedding array<float>, cluster string, whole int"


def _plain_clusters(vectors, clusters, rounds):
    """Lloyd's rounds with every distance computed."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


def test_clusters_equal_those_of_all_distances(spark):
    rng = random.Random(5)
    rows = {i: [rng.choice([-1, 0, 2]) + rng.gauss(0, 0.3) for _ in range(4)] for i in range(300)}
    rows |= {i: rows[i % 7] for i in range(300, 400)}  # copies and ties
    odd = [(1000, None), (1001, [0.5]), (1002, [0.1, None, 0.2, 0.3]), (1003, [0.1, math.nan, 0.2, 0.3]), (1004, [math.inf] * 4)]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in [*rows.items(), *odd]], VECTORS)
    found, centroids = cluster_vectors(df, "vec_id", "embedding", size=4, clusters=12, rounds=3)
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows.items()}
    want, plain = _plain_clusters(whole, 12, 3)
    assert centroids == plain
    assert {r.vec_id: (r["cluster"], r.distance) for r in found.collect()} == want


@pytest.mark.parametrize("rows, centroids", [([], 0), ([(None, [1.0, 2.0]), (None, [1.0, 2.0]), (3, [0.0, 0.0])], 3)])
def test_clusters_of_few_vectors(spark, rows, centroids):
    df = spark.createDataFrame([(*row, None, None) for row in rows], VECTORS)
    found, got = cluster_vectors(df, "vec_id", "embedding", size=2)
    assert len(got) == centroids and found.count() == len(rows)
    assert all(r.distance == 0 for r in found.collect())


def test_pivots_spare_distances_but_lose_none():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-2000, 2000, (40, 8))
    vectors = centroids[rng.integers(0, 40, 2000)] + rng.integers(-60, 60, (2000, 8))
    pivots = rng.integers(-2000, 2000, (6, 8))
    search = PivotSearch(centroids, pivots)
    far = _distances(vectors, pivots)
    exact = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (search.bounds(far) <= exact).all()
    nearest, distance = search.nearest(vectors, far)
    assert (nearest == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert search.measured < 0.3 * exact.size


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


TEXTS = [
    "Hello world, it's 2024!  Two  spaces\n\n\tand tabs  ", "", None, " ", "\n", "aaaaaaaaaaaaaaaaaaaaaaa", "ünïcödé 漢字 😀 İstanbul x",
    "<|endoftext|> they'll've", "﷐x\x00\x01", "unbelievably antidisestablishmentarianism " * 30, "Hello world, it's 2024!",
]


@pytest.mark.parametrize("learned", [False, True])
def test_tokens_equal_those_of_the_plain_encoder(spark, ranks, learned):
    df = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, ids string")
    pairs = BytePairs(spark, ranks)
    if learned:
        pairs.learn_common_words(df, most=20)
    found = df.select("doc_id", pairs.encode("text").alias("ids")).select("*", pairs.decode("ids").alias("bytes")).collect()
    encoder = tiktoken.Encoding("plain", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert list(row.ids) == encoder.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_tokens_of_no_texts(spark, ranks):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert df.select(BytePairs(spark, ranks).learn_common_words(df).encode("text")).collect() == []


def _plain_phrases(docs, least, most):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            score, _, left, right = min((math.floor(Fraction(2000000 * a, f[p[:k]] + f[p[k:]])), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_phrases_equal_those_of_plain_counting(spark):
    rng = random.Random(3)
    names = ["New", "york", "city", "the", "of", "é", "a b", "x" * 300]
    text = lambda: "".join(rng.choices(names, [5, 5, 4, 9, 9, 2, 1, 1])[0] + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(60))
    docs = [(text(), rng.choice(["en", "de", None, "und"])) for _ in range(80)]
    docs += [("New York city hall, new york CITY hall", "en")] * 20 + [(None, "en"), ("", None), (" .,", "fr")]
    df = spark.createDataFrame([(t, l, 1) for t, l in docs], "text string, lang string, n int").repartition(5)
    got = sorted(tuple(r) for r in collocations(df, least=5, most=40).collect())
    assert got == _plain_phrases(docs, 5, 40)


def test_phrases_of_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_runs_are_counts_of_leading_words():
    rng = np.random.default_rng(2)
    words, weights = rng.integers(1, 5, (500, 3)), rng.integers(1, 4, 500)
    want = Counter()
    for row, weight in zip(words.tolist(), weights.tolist()):
        want.update({tuple(row[:depth]): weight for depth in (1, 2, 3)})
    got = {tuple(words[at, :depth].tolist()): weight for at, depth, weight in sorted_runs(words, weights, 20)}
    assert got == {key: n for key, n in want.items() if n >= 20}


def test_queries_return_a_row_for_each_vector_and_text(spark, small_folder):
    vectors = spark.read.parquet(f"{small_folder}/embeddings.parquet")
    clusters = queries.vector_clusters(spark, small_folder).collect()
    assert len(clusters) == vectors.count()
    assert {r.inertia for r in clusters} == {sum(r.distance for r in clusters)}
    texts = dict(spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "text").collect())
    tokens = queries.token_round_trip(spark, small_folder).collect()
    assert {r.doc_id: r.decoded_sha256 for r in tokens} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
