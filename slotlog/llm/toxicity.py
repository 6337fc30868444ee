"""Toxic spans by a linear-chain conditional random field.

Each word of a text is either clean or toxic. The field weighs what a word looks like, by itself and
by its first letters, and how the two tags follow each other; summing over all taggings forwards and
backwards gives each word's probability of being toxic. All words together make the score of the text:
one that never occurs in clean texts is enough, of doubtful ones it takes several. In toxic texts, words
over one half are reported with their offsets.

Labels mark whole documents. Words and beginnings of words that occur, or occur repeatedly, in more toxic
documents than chance allows become the features; their words in toxic documents are the toxic tokens that
the field is trained on, all words of clean documents the clean ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlog.llm.frames import materialised

_WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)


def _words(text: str) -> list[str]:
    """The words of a text, each in lower case by itself: some letters become two, which could split a word."""
    return [word.lower() for word in _WORD.findall(text)]


def _features(word: str) -> list[str]:
    """A word and its beginnings, the latter marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights in favour of the tag toxic: of features, of any word, and of a tag after another.

    ``follow[a, b]`` is the weight of tag ``b`` (1: toxic) after tag ``a``. ``text_odds`` are the log odds
    of a text without telling words to be toxic, and what each unit of ``text_evidence`` adds to them.
    """

    weights: dict[str, float]
    bias: float
    follow: np.ndarray
    text_odds: tuple[float, float] = (-3.0, 1.0)

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in _features(word))


def toxic_probabilities(emission: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Each word's marginal probability of the tag toxic, by the forward-backward algorithm."""
    (stay, turn), (end, last) = np.exp(follow).tolist()
    weight = np.exp(np.clip(emission, -50, 50)).tolist()
    ahead, clean, toxic = [], 0.5, 0.5
    for at, w in enumerate(weight):  # plain numbers: arrays of two cost far more than the sums
        if at:
            clean, toxic = clean * stay + toxic * end, clean * turn + toxic * last
        total = clean + toxic * w
        clean, toxic = clean / total, toxic * w / total
        ahead.append((clean, toxic))
    out, clean, toxic = np.empty(len(weight)), 0.5, 0.5
    for at in range(len(weight) - 1, -1, -1):
        good, bad = ahead[at][0] * clean, ahead[at][1] * toxic
        out[at] = bad / (good + bad)
        toxic *= weight[at]
        clean, toxic = stay * clean + turn * toxic, end * clean + last * toxic
        total = clean + toxic
        clean, toxic = clean / total, toxic / total
    return out


def text_evidence(chances: np.ndarray, floor: float) -> float:
    """How much a text's words speak for a toxic one: the negative log of the chance that none is toxic.

    Words no likelier toxic than any, ``floor``, add nothing, so that length by itself does not count.
    """
    return float(np.maximum(np.log1p(-floor) - np.log1p(-np.minimum(chances, 1 - 1e-6)), 0).sum())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents each feature occurs, and in how many more than once."""
    schema = pa.schema([("feature", pa.string()), *((name, pa.int64()) for name in ("bad", "good", "bad_again", "good_again"))])

    def table(counts: tuple[Counter, ...]) -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)], schema=schema)

    counts = tuple(Counter() for _ in range(4))
    for batch in batches:
        for toxic, text in zip(batch.column(0), batch.column(1)):
            seen: Counter = Counter()
            for word, times in Counter(_words(text.as_py())).items():
                for feature in _features(word):
                    seen[feature] += times
            clean = 1 - toxic.as_py()
            counts[clean].update(seen.keys())
            counts[2 + clean].update(feature for feature, times in seen.items() if times > 1)
            if len(counts[0]) + len(counts[1]) > 300_000:
                yield table(counts)
                counts = tuple(Counter() for _ in range(4))
    yield table(counts)


def _telling_features(rows: DataFrame, limit: int, chance: float) -> dict[str, float]:
    """Features more frequent in toxic documents than chance allows, with their log odds.

    Any word of a few toxic documents may be missing from the clean ones by accident, but few words are
    repeated in several documents. So repetition tells with fewer documents: its level lets in less than one
    accidental feature among those repeated in enough documents to reach it.
    """
    total = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    if not total.get(1) or not total.get(0):
        return {}
    kinds = "bad", "good", "bad_again", "good_again"
    counts = rows.select("toxic", "text").mapInArrow(_count_features, "feature string, " + ", ".join(f"{k} long" for k in kinds))
    counts = materialised(counts.groupBy("feature").agg(*(F.sum(k).alias(k) for k in kinds)).where("bad > 0 or good_again > 0"))
    usual = total[1] / (total[0] + total[1])

    def evidence(bad: Column, good: Column) -> Column:
        """By Chernoff's bound, exp(-evidence) limits the chance that so many of a feature's documents are toxic."""
        rate = bad / F.greatest(bad + good, F.lit(1))
        sure = bad * F.log(rate / usual) + F.when(good > 0, good * F.log((1 - rate) / (1 - usual))).otherwise(0)
        return F.when(rate > usual, sure).otherwise(0.0)

    again = F.col("bad_again") + F.col("good_again")
    tested, level = 0, math.inf
    for docs, features in sorted(counts.where(again > 0).groupBy(again).count().collect(), reverse=True):
        tested += features
        if -docs * math.log(usual) < math.log(tested):  # so few documents could not tell
            break
        level = math.log(tested)
    odds = F.log((F.col("bad") + 0.5) / (total[1] + 1)) - F.log((F.col("good") + 0.5) / (total[0] + 1))
    seen, repeated = evidence(F.col("bad"), F.col("good")), evidence(F.col("bad_again"), F.col("good_again"))
    best = (
        counts.select("feature", odds.alias("odds"), seen.alias("seen"), repeated.alias("repeated"))
        .where((F.col("seen") > -math.log(chance)) | (F.col("repeated") > level))
        .orderBy(F.desc(F.greatest("seen", "repeated")), "feature")
        .limit(limit)
    )
    return {row["feature"]: row["odds"] for row in best.collect()}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    sample_docs: int = 20_000,
    max_features: int = 3_000,
    chance: float = 1e-7,
    seed: int = 11,
) -> ToxicityModel:
    """A field trained on the texts of documents that ``labels`` marks as toxic (1) or clean (0).

    It learns from a random choice of about ``sample_docs`` labelled documents, or all if there are fewer,
    and keeps at most ``max_features`` features. The toxic share of the documents that hold a feature has less
    than ``chance`` to come about by accident, or that of the documents that repeat it is as telling. Null labels and texts teach nothing. Without both kinds of documents the model
    finds nothing toxic.
    """
    marks = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    share = sample_docs / max(marks.count(), 1)
    marks = marks.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    rows = materialised(texts.join(marks, "id").select("toxic", "text"))
    telling = _telling_features(rows, max_features, chance)
    if not telling:
        return ToxicityModel({}, -20.0, np.zeros((2, 2)))

    kind = "bad array<string>, words long, tags array<long>"

    @F.arrow_udf(f"struct<{kind}>")
    def tagged(texts: pa.Array, labels: pa.Array) -> pa.Array:
        """A text's words with a telling feature, its number of words, and how tags follow each other."""
        out = []
        for one, label in zip(texts.to_pylist(), labels.to_pylist()):
            words = _words(one)
            hits = [any(f in telling for f in _features(w)) for w in words]
            tags = np.array(hits, np.int64) * label
            follow = np.bincount(2 * tags[:-1] + tags[1:], minlength=4).tolist()
            out.append({"bad": [w for w, hit in zip(words, hits) if hit], "words": len(words), "tags": follow})
        fields = [("bad", pa.list_(pa.string())), ("words", pa.int64()), ("tags", pa.list_(pa.int64()))]
        return pa.array(out, pa.struct(fields))

    tokens = rows.select("toxic", tagged("text", "toxic").alias("t"))
    sums = tokens.agg(F.sum("t.words"), *(F.sum(F.col("t.tags")[i]) for i in range(4))).first()
    hits = tokens.select("toxic", F.explode("t.bad").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n")
    )
    counted = hits.orderBy(F.desc("n"), "word").limit(20 * max_features).collect()
    model = _train(telling, [(r["word"], r["bad"], r["n"] - r["bad"]) for r in counted], sums[0], np.array(sums[1:], float))
    told = rows.select("toxic", _tagger(model)("text")["evidence"].alias("evidence")).toPandas()
    return replace(model, text_odds=_text_odds(told["evidence"].to_numpy(float), told["toxic"].to_numpy(float)))


def _text_odds(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Platt's scaling: the logistic law that turns evidence into the probability of a toxic text."""
    bad = toxic.sum()
    target = np.where(toxic > 0, (bad + 1) / (bad + 2), 1 / (len(toxic) - bad + 2))
    inputs = np.stack([np.ones(len(evidence)), evidence], 1)
    odds = np.array([math.log((bad + 1) / (len(toxic) - bad + 1)), 0.0])

    def loss(odds: np.ndarray) -> float:
        sums = inputs @ odds
        return float((np.logaddexp(0, sums) - target * sums).sum() + 5e-4 * odds @ odds)

    for _ in range(100):
        rate = 1 / (1 + np.exp(-np.clip(inputs @ odds, -50, 50)))
        slope = inputs.T @ (target - rate) - 1e-3 * odds
        bend = (inputs * (rate * (1 - rate))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        while loss(odds + step) > loss(odds) and np.abs(step).max() > 1e-9:  # a full step can overshoot
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        odds = odds + step
    return float(odds[0]), float(odds[1])


def _train(telling: dict[str, float], tokens: list[tuple[str, int, int]], words: int, tags: np.ndarray) -> ToxicityModel:
    """Maximum likelihood of the tags given the words, with a penalty on large weights.

    Given its neighbours' tags a token's own tag follows a logistic law, so the weights of features
    are fitted by gradient steps on that law, at the usual neighbours, and those of tag pairs from how much
    more often the pair occurs than its tags would by themselves.
    """
    names = {name: i for i, name in enumerate(telling)}
    used = np.zeros((len(tokens), len(names)), np.float32)
    for row, (word, _, _) in enumerate(tokens):
        for feature in _features(word):
            if feature in names:
                used[row, names[feature]] = 1
    bad = np.array([b for _, b, _ in tokens], float)
    good = np.array([g for _, _, g in tokens], float)
    pairs = (tags + 1).reshape(2, 2)
    follow = np.log(pairs * pairs.sum() / (pairs.sum(1, keepdims=True) * pairs.sum(0)))  # how usual a tag is, the bias tells
    follow = 0.25 * (follow - follow[:1, :1])  # neighbours hint at a tag, the word itself decides
    follow -= follow[0, 0]
    bias = -np.log(max(words, 1) / max(bad.sum(), 1))
    weights = np.array(list(telling.values())) / np.maximum(used.sum(1).max(initial=1), 1)
    scale = used.T @ (bad + good) / 4 + 1
    for _ in range(200):
        rate = 1 / (1 + np.exp(-np.clip(used @ weights + bias, -50, 50)))
        weights += (used.T @ (bad - (bad + good) * rate) - 0.01 * weights) / scale / 2
    return ToxicityModel(dict(zip(names, weights.tolist())), float(bias), follow)


def toxicity_of(model: ToxicityModel, text: str | Column) -> Column:
    """A struct column: ``score`` of the whole text, 0 to 1, and its toxic ``spans``.

    A span has the offsets ``start`` and ``end`` in characters and the probability ``toxic``, over one
    half. Texts that score no more than one half have none. Texts without a word, and null texts, score
    as low as any.
    """
    found = _tagger(model)(text)
    return F.struct(found["score"].alias("score"), found["spans"].alias("spans"))


def _tagger(model: ToxicityModel) -> Callable[[str | Column], Column]:
    """A function that gives a text's ``score``, the ``evidence`` it rests on, and its toxic ``spans``."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("toxic", pa.float64())])
    reach = 20  # words on either side within which neighbours still matter

    @F.arrow_udf("score double, evidence double, spans array<struct<start: bigint, end: bigint, toxic: double>>")
    def tag(texts: pa.Array) -> pa.Array:
        known: dict[str, float] = {}
        floor = float(toxic_probabilities(np.full(3, model.bias), model.follow)[1])
        scores, proofs, spans = [], [], []
        for one in texts:
            value = one.as_py() or ""
            words = _words(value)
            weights = []
            for word in words:
                weight = known.get(word)
                if weight is None:
                    if len(known) > 500_000:
                        known.clear()
                    weight = known[word] = model.word_weight(word)
                weights.append(weight)
            emission = np.array(weights, float)
            told = np.flatnonzero(emission)
            evidence, found = 0.0, []
            if len(told):
                near = np.zeros(len(words) + 2 * reach, bool)
                for shift in range(2 * reach + 1):
                    near[told + shift] = True
                near = np.flatnonzero(near[reach : reach + len(words)])
                chances = np.full(len(words), floor)
                for run in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
                    chances[run] = toxic_probabilities(emission[run] + model.bias, model.follow)
                evidence = text_evidence(chances, floor)
            score = 1 / (1 + math.exp(-max(-50.0, min(50.0, model.text_odds[0] + model.text_odds[1] * evidence))))
            if score > 0.5 and len(told):
                places = [m.span() for m in _WORD.finditer(value)]
                found = [{"start": places[i][0], "end": places[i][1], "toxic": float(chances[i])} for i in np.flatnonzero(chances > 0.5)]
            scores.append(score)
            proofs.append(evidence)
            spans.append(found)
        columns = [pa.array(scores, pa.float64()), pa.array(proofs, pa.float64()), pa.array(spans, pa.list_(span))]
        return pa.StructArray.from_arrays(columns, ["score", "evidence", "spans"])

    return tag
