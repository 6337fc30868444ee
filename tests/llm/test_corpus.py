"""The corpus operators on small rows made up for the tests, against plain versions of what they compute."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotlog.llm import archives, decontamination, language_id, license_scan, license_texts, mixing
from slotlog.llm import passages, quality, simhash, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, cut string, score double"


@pytest.fixture(scope="module")
def words():
    random.seed(5)
    return ["".join(random.choices("abcdeéß", k=random.randint(2, 7))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, words):
    """Distinct, copied, near, null, empty, blank, very long and repeated rows, with columns whose names clash."""
    text = lambda n: " ".join(random.choices(words, k=n))
    passage, base = text(60), text(200)
    texts = [text(80) for _ in range(12)] + [base, base, base + " end", None, "", " \n", "short", text(30_000), "la " * 400]
    texts += [text(40) + " " + passage + " " + text(40), passage, text(5) + passage + text(9)]
    rows = [(i, t, "en", None if i % 3 else "web", "x", 0.5) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "no id " + text(50), None, "web", None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def pairs(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_repeated_passages_match_a_search_of_every_string(docs):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = collections.Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = collections.Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, int)
        for at in range(len(text) - 199):
            if seen[text[at : at + 200]] > 1:
                gone[at : at + 200] = 1
        gone[-1] = 0
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected[doc_id, kept, int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum())] += 1
    found = passages.cut_repeats(docs).select("doc_id", "cut.kept", "cut.n_removed", "cut.n_spans").collect()
    assert collections.Counter((r[0], bytes(r[1]), r[2], r[3]) for r in found) == expected
    assert passages.cut_repeats(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = np.array([simhash._fingerprint(r.text, 3) for r in rows])
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count((prints ^ prints[i]).view(np.uint64)) <= 3):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    ids = collections.defaultdict(list)
    for row, g in zip(rows, group):
        ids[g].append(row.doc_id)
    least = {g: min((i for i in members if i is not None), default=None) for g, members in ids.items()}
    expected = sorted(((r.doc_id, int(p), least[g]) for r, p, g in zip(rows, prints, group)), key=str)
    assert sorted(pairs(simhash.near_duplicate_groups(docs), "*"), key=str) == expected
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width", [21, 22])
def test_words_one_bit_apart_share_a_codeword(width):
    some = np.random.default_rng(3).integers(0, 1 << width, 500)
    near = simhash.near_codewords(some, width)
    for bit in range(width):
        other = simhash.near_codewords(some ^ (1 << bit), width)
        assert ((near[:, :, None] == other[:, None, :]) & (near >= 0)[:, :, None]).any((1, 2)).all()


def test_near_fingerprints_are_linked(spark):
    draw = np.random.default_rng(4)
    base = draw.integers(-(2**62), 2**62, 60)
    near = [int(b) ^ sum(1 << int(k) for k in draw.choice(62, size, replace=False)) for b in base for size in (1, 2, 3)]
    prints = spark.createDataFrame([(int(x),) for x in {*map(int, base), *near}], "fingerprint long")
    roots = dict(pairs(simhash.connected_components(simhash.fingerprint_links(prints)), "node", "root"))
    for i, b in enumerate(base):
        assert len({roots[int(b)], *(roots[n] for n in near[3 * i : 3 * i + 3])}) == 1


def test_measures_match_a_plain_count(docs):
    def plain(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(found, found[1:], found[2:]))
        often, inside = collections.Counter(runs), set()
        for at, run in enumerate(runs):
            inside |= {at, at + 1, at + 2} if often[run] > 1 else set()
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    extra = docs.select("doc_id", "text").union(docs.limit(1).select(F.lit(99), F.lit("a b c\na b c\n#x | y\n a b c")))
    found = quality.text_measures(extra)
    columns = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert sorted(pairs(found, *columns), key=str) == sorted(((r.doc_id, *plain(r.text)) for r in extra.collect()), key=str)
    assert quality.quality_verdicts(quality.text_measures(docs.limit(0))).count() == 0


def test_rules_find_the_bad_texts_without_labels(spark, words):
    good = [" ".join(random.choices(words, k=150)) for _ in range(80)]
    bad = ["### $$$ ".join(random.choices(words, k=150)) for _ in range(15)]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    assert {i for i, kept in pairs(quality.quality_verdicts(quality.text_measures(rows)), "doc_id", "kept") if kept} == set(range(80))


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": ["ba", "lo", "mi"], "bb": ["žu", "krt", "zeg"]}
    text = lambda lang, n: " ".join("".join(random.choices(alphabets[lang], k=3)) for _ in range(n))
    known = spark.createDataFrame([(text(k, 50), k) for k in alphabets for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language_id.fit_language_model(known)
    odd = [(text("aa", 20), "aa"), (text("bb", 100_000), "bb"), (None, "und"), ("", "und"), ("12 %", "und")]
    tested = spark.createDataFrame(odd, "text string, expected string").withColumn("found", language_id.language_of(model, "text"))
    assert all(found == expected and 0 <= score <= 1 for found, expected, score in pairs(tested, "found.lang", "expected", "found.score"))
    untrained = language_id.fit_language_model(known.limit(0))
    assert {lang for (lang,) in pairs(tested.select(language_id.language_of(untrained, "text").alias("f")), "f.lang")} == {"und"}
    assert np.allclose(np.exp2(-model.bits[:, 1:]).sum(1) + np.exp2(-model.bits[:, 0]) * (257 - model.bits.shape[1]), 1, atol=1e-3)


def test_toxic_spans_are_learned_from_document_labels(spark, words):
    made = [(i, " ".join(random.choices(words, k=60) + (["vilest"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    odd = [("so Vilest a day", 1), ("so fine a day", 0), (None, 0), ("", 0), ("fine " * 50_000 + "vilest", 1)]
    found = spark.createDataFrame(odd, "text string, toxic int").withColumn("f", toxicity.toxicity_of(model, "text")).collect()
    assert all((r.f.score >= 0.5) == bool(r.toxic) for r in found)
    assert [(s.start, s.end) for s in found[0].f.spans] == [(3, 9)]
    assert toxicity.fit_toxicity_model(table.limit(0), table.limit(0)).weights == {}


def test_a_language_with_little_text_keeps_its_sequences(spark):
    rows = [("the cat sat on the mat and ran " * 9, "en")] * 50 + [("ženy žijí v domě", "cs")]
    table = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.fit_language_model(table, max_grams=12)
    found = table.select("lang", language_id.language_of(model, "text").alias("f"))
    assert all(lang == known for lang, known in pairs(found, "f.lang", "lang"))


def test_few_toxic_texts_teach_words_that_clean_texts_also_hold(spark, words):
    """Several words with this made-up beginning make a text toxic; a clean one may hold one by accident."""
    odd = lambda n: ["zorgu" + random.choice(words) for _ in range(n)]
    made = [(i, " ".join(random.choices(words, k=60) + odd(4 if i % 20 == 0 else int(i % 20 == 1))), int(i % 20 == 0)) for i in range(200)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    tested = [(" ".join(random.choices(words, k=60) + odd(n)), int(n > 1)) for n in (0, 1, 6) * 5]
    found = spark.createDataFrame(tested, "text string, toxic int").select("toxic", toxicity.toxicity_of(model, "text").alias("f"))
    assert all((score >= 0.5) == bool(toxic) for toxic, score in pairs(found, "toxic", "f.score"))


def test_toxic_spans_survive_letters_that_grow_in_lower_case(spark):
    model = toxicity.ToxicityModel({"scum": 30.0}, -10.0, np.zeros((2, 2)))
    text = "İstanbul is full of SCUM today"
    found = spark.createDataFrame([(text,)], "text string").select(toxicity.toxicity_of(model, "text").alias("f")).first().f
    assert [text[s.start : s.end] for s in found.spans] == ["SCUM"]


def test_marginals_match_a_sum_over_all_taggings():
    emission, follow = np.array([0.3, -1.0, 2.0, 0.5]), np.array([[0.0, -0.7], [0.2, 0.9]])
    total, toxic = 0.0, np.zeros(4)
    for number in range(16):
        tags = [number >> i & 1 for i in range(4)]
        weight = np.exp(sum(e * t for e, t in zip(emission, tags)) + sum(follow[a, b] for a, b in zip(tags, tags[1:])))
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert np.allclose(toxicity.toxic_probabilities(emission, follow), toxic / total)


def test_reordered_benchmark_items_are_found(spark, words):
    item = random.sample(words, 40)
    moved = " ".join([*words[:9], *item[20:], *words[9:30], *item[:20]])
    rows = [(1, " ".join(item).replace("a", "A")), (2, moved), (3, " ".join(item[:25])), (4, None), (5, ""), (6, " ".join(words[::-1]))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "a b c d e f"), (9, "too short")], "item_id long, text string")
    found = decontamination.with_leaks(table, benchmark).select("doc_id", F.inline("leaks"))
    assert sorted(pairs(found, "*")) == [(1, 7, 1.0), (2, 7, 1.0)]
    assert {len(x) for (x,) in pairs(decontamination.with_leaks(table, benchmark.limit(0)), "leaks")} == {0}


def test_sources_reach_their_weights(spark):
    table = spark.range(6000).select("id", F.when(F.col("id") < 5000, "big").when(F.col("id") < 5990, "small").alias("source"), F.lit("text").alias("text"))
    sizes = mixing.source_sizes(table)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 0.5), ("missing", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(table, mixing.repetition_rates(sizes, weights.where("source is null or source <> 'missing'")), key=("id",))
    counts = dict(pairs(mixed.groupBy("source").count(), "*"))
    assert all(abs(counts[k] - n) < 5 * n**0.5 * (1 + 240**0.5 * (k is None)) for k, n in {"big": 2400, "small": 2400, None: 1200}.items())
    assert pairs(mixed, "*") == pairs(mixed, "*")
    assert mixing.mix_sources(table.limit(0), mixing.repetition_rates(mixing.source_sizes(table.limit(0)), weights), key=("id",)).count() == 0


def test_license_notices_are_found_within_texts(spark, words):
    notices = license_texts.LICENSE_NOTICES
    edited = notices["BSD"].replace("binary", "other", 1)
    rows = [(1, "intro words here " + edited + " tail"), (2, None), (3, ""), (4, "a b c " * 500 + notices["MIT"]), (5, " ".join(words))]
    found = license_scan.license_matches(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(pairs(found, "doc_id", "license")) == [(1, "BSD"), (4, "MIT")]


def test_notices_of_few_words_are_found(spark):
    rows = [(1, "Some text. ALL RIGHTS, reserved. More"), (2, "all rights are reserved"), (3, "All rights reserved."), (4, "Copyleft"), (5, "reserved")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(pairs(license_scan.license_matches(table), "*")) == [(n, "All rights reserved", 1.0) for n in (1, 3)]
    assert pairs(license_scan.license_matches(table, {"left": "copyleft", "none": "..."}), "*") == [(4, "left", 1.0)]


def test_edited_counts_equal_a_new_count():
    counter = token_counts._counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    parts = ["it's", "we'll ", " ", "  ", "\n\n", "don", "'t", "2024", "%%", " a", "é", "\t ", "x"]
    for _ in range(200):
        text = "".join(random.choices(parts, k=random.randint(0, 300)))
        tree = token_counts.CountTree.of(text, counter)
        for _ in range(4):
            new = "".join(random.choices(parts, k=random.randint(0, 4)))
            text, _ = tree.edit(text, random.randint(0, len(text) + 3), random.randint(0, 20), new, counter)
            assert tree.n_tokens == len(counter.encode(text))
            tree = token_counts.CountTree.unpacked(tree.packed())
    long = token_counts.CountTree.of("a" * 70_000 + " b", counter)
    assert token_counts.CountTree.unpacked(long.packed()).blocks == long.blocks


@pytest.mark.parametrize("version", [1, 2])
def test_arc_records_come_back_from_warc(spark, scratch, version):
    payloads = [b"same", b"WARC/1.0\r\n\r\n\xff\x00", b"same", b"", "é".encode()]
    more = b"" if version == 1 else b"200 - - 0 a.arc "
    about = b"%d 0 made-up\nfields\n" % version
    blocks = [(b"filedesc://a.arc 0.0.0.0 20240301 text/plain ", about)]
    blocks += [(b"http://a.example/%d 192.0.2.1 20240301101500 text/html " % i, b"HTTP/1.1 200 OK\r\nN: %d\r\n\r\n" % i + p) for i, p in enumerate(payloads)]
    os.makedirs(f"{scratch}/arc")
    with open(f"{scratch}/arc/a.arc", "wb") as out:
        out.write(b"".join(head + more + b"%d\n" % len(block) + block + b"\n" for head, block in blocks))
    number = archives.http_field(F.col("http"), "N").cast("long")
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", latest=number)
    found = archives.archived_payloads(archives.read_warc(spark, f"{scratch}/warc"), number)
    digest = lambda p: base64.b32encode(hashlib.sha1(p).digest()).decode()
    expected = [(i, len(p), digest(p), "revisit" if i == 0 else "response", 2 if i == 0 else None) for i, p in enumerate(payloads)]
    assert sorted(pairs(found, "*"), key=lambda r: r[0]) == expected
