"""Language identification by prediction by partial matching.

For every language a context tree holds which bytes followed which contexts of up to three bytes.
A text's code length under a tree is exact: a byte seen in the longest known context costs its
share there; any other byte pays that context's escape and is coded in the next shorter one,
without the bytes already ruled out. The language with the shortest code wins.

The trees are frozen after training and flattened into one cost table, so scoring a byte is one
lookup for all languages together, and memory does not depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlog.llm.frames import row_blocks, utf8_parts

UNDETERMINED = "und"
BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits of every byte after every known context, for each language.

    ``byte_class`` maps a byte to its class; bytes never seen in training share class 0, which also
    stands for what comes before a text. ``state`` gives the longest known context for the last
    three classes, ``bits`` the cost by context, class and language.
    """

    languages: tuple[str, ...]
    byte_class: np.ndarray
    state: np.ndarray
    bits: np.ndarray


def _previous(data: np.ndarray, starts: np.ndarray, back: int) -> np.ndarray:
    """The byte class ``back`` places earlier in the same text, 0 before its start."""
    out = np.zeros_like(data)
    out[back:] = data[:-back]
    for ahead in range(back):
        at = starts + ahead
        out[at[at < len(out)]] = 0
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and language, how often each byte followed each three bytes."""
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        data, bounds = utf8_parts(batch.column(1))
        for first, last in row_blocks(bounds, 1 << 22):
            part = data[bounds[first] : bounds[last]]
            starts = bounds[first:last] - bounds[first]
            code = part.astype(np.int64)
            for back in (1, 2, 3):
                code |= _previous(part, starts, back).astype(np.int64) << (8 * back)
            per_byte = np.repeat(np.arange(first, last), np.diff(bounds[first : last + 1]))
            for lang in set(langs[first:last]):
                grams, n = np.unique(code[(langs == lang)[per_byte]], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": n}
                )


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_bytes: int = 2_000_000,
    max_grams: int = 150_000,
    seed: int = 7,
) -> LanguageModel:
    """Context trees of every language in ``labelled``.

    Rows with a null text or language teach nothing. Each language learns from a random choice of
    whole texts with about ``sample_bytes`` bytes in all, or from everything it has if that is less.
    Of each language the ``max_grams`` most frequent four-byte sequences are kept, however much text others have.
    Without any usable row the model knows no language and every text is undetermined.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()
    if not sizes:
        return LanguageModel((), np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((1, 1, 0)))
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("lang") == row["lang"], sample_bytes / max(row["size"], 1)).otherwise(share)
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    counts = (
        rows.where(draw < share)
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # few, as they come from samples
        .sort_values(["n", "lang", "gram"], ascending=[False, True, True])
        .groupby("lang")
        .head(max_grams)
    )
    return _flatten(counts["lang"].to_numpy(), counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(float))


def _flatten(lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModel:
    """The cost table of the context trees that these counts describe."""
    languages, lang = np.unique(lang.astype(str), return_inverse=True)
    seen = np.unique(gram & 255)
    seen = seen[seen > 0]
    byte_class = np.zeros(256, np.uint8)
    byte_class[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    unseen_bytes = 256 - len(seen)

    symbol = byte_class[gram & 255].astype(np.int64)
    context = np.zeros_like(gram)
    orders, state, made = [], np.zeros(width**3, np.int32), 0
    for order in range(4):
        if order:
            context = context + byte_class[(gram >> (8 * order)) & 255].astype(np.int64) * width ** (order - 1)
        known, node = np.unique(context, return_inverse=True)
        state.reshape(-1, width**order)[:, known] = made + np.arange(len(known))
        orders.append((len(known), node))
        made += len(known)

    bits = np.zeros((made, width, len(languages)), np.float32)
    for number in range(len(languages)):  # one at a time, to need little memory
        own, lower, parents, row = lang == number, np.full((1, width), 1 / 256), np.zeros(len(gram), np.int64), 0
        for size, node in orders:
            parent = np.zeros(size, np.int64)
            parent[node] = parents
            count = np.zeros((size, width))
            np.add.at(count, (node[own], symbol[own]), n[own])
            count[:, 0] = 0
            total, kinds = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
            shorter = lower[parent]
            left = np.where(count > 0, 0, shorter)
            escape = kinds / np.maximum(total + kinds, 1) / np.maximum(left.sum(1, keepdims=True) + left[:, :1] * (unseen_bytes - 1), 1e-30)
            lower = np.where(total > 0, count / np.maximum(total + kinds, 1) + escape * left, shorter)
            bits[row : row + size, :, number] = -np.log2(np.maximum(lower, 1e-30))
            parents, row = node, row + size
    return LanguageModel(tuple(map(str, languages)), byte_class, state, bits)


def code_lengths(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Bits of every text under every language."""
    data, bounds = utf8_parts(texts)
    out = np.zeros((len(texts), len(model.languages)))
    width = round(len(model.state) ** (1 / 3))
    flat = model.bits.reshape(-1, len(model.languages))
    for begin in range(0, len(data), BLOCK_BYTES):
        end = min(begin + BLOCK_BYTES, len(data))
        from_ = max(0, begin - 3)
        classes = model.byte_class[data[from_:end]]
        first = int(np.searchsorted(bounds, from_, "left"))
        starts = bounds[first : int(np.searchsorted(bounds, end, "left"))] - from_
        context = np.zeros(len(classes), np.int32)
        for back in (3, 2, 1):
            context = context * width + _previous(classes, starts, back)
        costs = flat[model.state[context].astype(np.int64) * width + classes][begin - from_ :]
        row = int(np.searchsorted(bounds, begin, "right")) - 1
        rows = np.arange(row, int(np.searchsorted(bounds, end, "left")))
        rows = rows[bounds[rows + 1] > np.maximum(bounds[rows], begin)]
        out[rows] += np.add.reduceat(costs, np.maximum(bounds[rows], begin) - begin, axis=0, dtype=np.float64)
    return out


def language_of(model: LanguageModel, text: str | Column) -> Column:
    """A struct column: ``lang``, ``score`` and ``bits_per_byte`` of the whole text.

    ``score`` is the winner's share of the likelihood, from 0 to 1; ``bits_per_byte`` its code length
    per byte, high for text unlike any learned language. Equally short codes go to the first
    language in alphabetical order. A text that is null or has no letter gets ``und`` with score 0.
    """

    @F.arrow_udf("lang string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        bits = code_lengths(model, texts)
        best = bits.argmin(1) if len(texts) else np.zeros(0, np.int64)
        least = bits[np.arange(len(best)), best]
        score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
        size = np.maximum(np.diff(utf8_parts(texts)[1]), 1)
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        pa.default_memory_pool().release_unused()  # texts of earlier batches
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(least / size)], ["lang", "score", "bits_per_byte"])

    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    if not model.languages:
        return unknown
    predict = predict.asNondeterministic()  # keeps a later filter on the result from predicting every text twice
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)
