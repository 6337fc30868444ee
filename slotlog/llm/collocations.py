"""Phrases whose words stand together more often than apart, for each language of a corpus.

Every word of a text starts a suffix. Suffixes sorted by their first four words have all places of a
phrase side by side, so the size of such a run is the phrase's count. They are sorted by a multikey
quicksort: rows part into less than, equal to and greater than a pivot in one word, and only equal
ones go on to the next word. Parts with fewer rows than a phrase needs are left alone.

Sending every suffix through a shuffle would move many times the corpus, so two steps come first:

1. Words and pairs of neighbours are counted by fingerprint. The frequent ones set bits of a bitmap of
   fixed size. A phrase is frequent only if all its words and pairs are. A bit that is set by chance
   lets a rare phrase through, which the exact counts then drop.
2. Each task ends a suffix where a rare word or pair begins and counts equal suffixes, so that passages
   and phrases found everywhere travel as one row for each task.

What is left goes to partitions by its first two words, where it is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlog.llm.frames import materialised, row_blocks, utf8_parts

LONGEST = 4  # words of a phrase
BLOCK_BYTES = 1 << 20
BITMAP_BITS = 26
UNKNOWN = "und"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORD, _BLANK, _BREAK = range(3)
_KINDS = np.full(256, _WORD, np.uint8)
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\v\f\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * _ODD
    return numbers ^ (numbers >> np.uint64(29))


class _Block:
    """The words of some texts: ``ids`` into ``names``, and which words the next one follows in a piece."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, langs: pa.Array):
        data, kinds = _LOWER[data], _KINDS[data]
        inside = np.concatenate([[False], kinds == _WORD, [False]])
        first = np.zeros(len(data) + 1, bool)
        first[bounds[:-1]] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = np.ascontiguousarray(data[kinds == _WORD])
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]
        coded = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        self.names, self.ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        row = np.searchsorted(bounds, starts, "right") - 1
        piece = np.cumsum(kinds == _BREAK)[starts] if len(starts) else starts
        self.follows = np.zeros(len(starts), bool)
        self.follows[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
        coded = langs.dictionary_encode()
        self.langs, self.lang = coded.dictionary, coded.indices.to_numpy().astype(np.int64)[row]

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """A fingerprint of every word, and of every word with the next one; both depend on the language."""
        def hashed(names: pa.Array) -> np.ndarray:
            return np.array([xxhash.xxh64_intdigest(name) for name in names.to_pylist()], np.uint64)

        word = hashed(self.names)[self.ids] if len(self.ids) else np.zeros(0, np.uint64)
        one = _mixed(word + hashed(self.langs)[self.lang]) if len(self.ids) else word
        return one, _mixed(one * _ODD + np.append(word[1:], np.zeros(min(1, len(word)), np.uint64)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        data, bounds = utf8_parts(batch.column(1))
        for low, high in row_blocks(bounds, BLOCK_BYTES):
            yield _Block(data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low], batch.column(0)[low:high])


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        one, two = block.fingerprints()
        found, n = np.unique(np.concatenate([one, two[block.follows]]), return_counts=True)
        yield pa.RecordBatch.from_pydict({"print": found.view(np.int64), "n": n})


def _frequent_bits(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap with the bits of all words and pairs found at least so often; its size is fixed."""
    counts = texts.mapInArrow(_pair_counts, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
    bit = F.shiftrightunsigned("print", 64 - BITMAP_BITS)
    longs = counts.where(F.col("n") >= least).groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[longs["at"].to_numpy()] = longs["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _is_set(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    bit = prints >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _suffixes(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each language's number of words, with a null phrase, its frequent words, and its suffixes of more words."""
    for block in _blocks(batches):
        if not len(block.ids):
            continue
        one, two = block.fingerprints()
        frequent = _is_set(bitmap, one)
        goes_on = block.follows & _is_set(bitmap, two)
        many, size = len(block.names) + 1, len(block.ids)
        words = np.zeros((LONGEST, size + LONGEST), np.int64)  # 0: the suffix has ended
        reached = frequent.copy()
        for ahead in range(LONGEST):
            if ahead:
                reached = np.append(reached[:size] & np.append(goes_on[ahead - 1 :], np.zeros(ahead - 1, bool)), False)[:size]
            words[ahead, :size] = np.where(reached, np.append(block.ids[ahead:], np.zeros(ahead, np.int64)) + 1, 0)
        words = words[:, :size]

        def counted(rows: np.ndarray, depth: int) -> pa.RecordBatch:
            """Equal suffixes of up to ``depth`` words counted; two numbers stand for language and words."""
            head, tail = block.lang[rows] * many + words[0, rows], np.zeros(len(rows), np.int64)
            if depth > 1:
                head, tail = head * many + words[1, rows], words[2, rows] * many + words[3, rows]
            order = np.lexsort((tail, head))
            new = np.flatnonzero((np.diff(head[order], prepend=-1) != 0) | (np.diff(tail[order], prepend=-1) != 0))
            at = rows[order[new]]
            parts = [block.names.take(pa.array(w - 1, mask=w == 0)) for w in words[:depth, at]]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()), null_handling="skip")
            n = np.diff(np.append(new, len(rows)))
            return pa.RecordBatch.from_pydict({"lang": block.langs.take(pa.array(block.lang[at])), "phrase": phrase.cast(pa.string()), "n": n})

        per_lang = np.bincount(block.lang, minlength=len(block.langs))
        yield pa.RecordBatch.from_pydict({"lang": block.langs, "phrase": pa.nulls(len(per_lang), pa.string()), "n": per_lang})
        yield counted(np.flatnonzero(words[0] > 0), 1)
        yield counted(np.flatnonzero(words[1] > 0), LONGEST)


def sorted_runs(words: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Runs of equal leading words with a weight of ``least`` or more: a row of each, its words and weight.

    ``words`` has a row for each suffix and a number above zero for each of its words, then zeros. Rows are
    sorted by a multikey quicksort, in which a part of less than the least weight is abandoned.
    """
    parts = [(np.arange(len(words)), 0)]
    while parts:
        rows, depth = parts.pop()
        if depth == words.shape[1] or weights[rows].sum() < least:
            continue
        column = words[rows, depth]
        pivot = column[len(column) // 2]
        equal = rows[column == pivot]
        parts += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        if pivot and (weight := int(weights[equal].sum())) >= least:
            yield int(equal[0]), depth + 1, weight
            parts.append((equal, depth + 1))


def _frequent_phrases(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Frequent phrases with their counts, from all suffixes with the same two first words.

    Rows with a single word or none have their final counts already.
    """
    kept = []
    for batch in batches:
        longer = pc.fill_null(pc.match_substring(batch["phrase"], " "), False)
        kept.append(batch.filter(longer))
        yield batch.filter(pc.invert(longer))
    if not sum(batch.num_rows for batch in kept):
        return
    table = pa.Table.from_batches(kept).combine_chunks()
    texts, langs = (table[name].combine_chunks() for name in ("phrase", "lang"))
    lists = pc.split_pattern(texts, " ")
    sizes, flat = pc.list_value_length(lists).to_numpy(), lists.flatten().dictionary_encode()
    words = np.zeros((len(texts), LONGEST + 1), np.int64)
    words[:, 0] = langs.dictionary_encode().indices.to_numpy() + 1
    row = np.repeat(np.arange(len(texts)), sizes)
    words[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1] = flat.indices.to_numpy() + 1
    runs = [run for run in sorted_runs(words, table["n"].to_numpy(), least) if run[1] > 2]
    phrases = [" ".join(texts[at].as_py().split(" ")[: depth - 1]) for at, depth, _ in runs]
    found = [langs.take(pa.array([at for at, _, _ in runs], pa.int64())), pa.array(phrases, pa.string()), pa.array([n for *_, n in runs], pa.int64())]
    yield pa.RecordBatch.from_arrays(found, ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to four words found ``least`` times or more.

    A-Z count as a-z. Phrases end at punctuation and line ends and are joined by single spaces. A row with
    a null phrase has the number of all words of its language. Null texts are empty; a null language is
    ``und``. All occurrences count, overlapping ones and those in copies of a text too.
    """
    texts = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    bitmap = _frequent_bits(texts, least)
    rows = "lang string, phrase string, n long"
    counts = texts.mapInArrow(lambda b: _suffixes(b, bitmap), rows).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    wanted = counts.where("phrase is null or contains(phrase, ' ')" + f" or n >= {int(least)}")
    routed = wanted.repartition("lang", F.substring_index("phrase", " ", 2))
    return routed.mapInArrow(lambda b: _frequent_phrases(b, least), rows)


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, most: int = 2000, covered: int = 80
) -> DataFrame:
    """Each language's ``most`` phrases of two to four words that belong together, best first.

    A phrase found ``a`` times is cut after its first words: with ``l`` and ``r`` the counts of both parts,
    twice ``a`` out of ``l + r``, in millionths, tells how well they hold together. The weakest cut counts,
    the first of equal ones. A phrase is dropped if a longer frequent one that contains it is found at least
    ``covered`` percent as often. ``n`` is the number of words of the language.
    """
    counts = materialised(phrase_counts(docs, text, lang, least))
    phrases = counts.where("phrase is not null").select("lang", "phrase", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    found = phrases.withColumn("words", words).where(F.size("words") > 1)

    size = F.size("words")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    cuts = found.select("*", cut).select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, size).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = cuts.withColumn("score", score.cast("long")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    )

    start = F.explode(F.sequence(F.lit(1), size - 1)).alias("start")
    inner = found.where(size > 2).select("lang", "words", "a", start)
    inner = inner.select("*", F.explode(F.sequence(F.lit(2), F.least(size - 1, size - F.col("start") + 1))).alias("length"))
    longest = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    wide = "decimal(22,0)"
    hidden = F.coalesce(F.lit(100) * F.col("longer").cast(wide) >= F.lit(covered) * F.col("a").cast(wide), F.lit(False))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(~hidden).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    # The best of each of many shares first, so that no task ranks all phrases of a language.
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = kept.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best)))
    ranked = first.where(F.col("rank") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    totals = counts.where("phrase is null").select("lang", "n")
    return ranked.where(F.col("rank") <= most).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
