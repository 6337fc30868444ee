"""Finding licence notices in texts with MinHash over overlapping windows.

A text's word shingles are cut into overlapping windows, and each window is reduced to a few minimum
hashes, its bands. Templates get a window at every place, so any notice in a text has a window that
lies wholly inside it and meets the template's window at the same place. Two windows that share four
fifths of their shingles agree in one of four bands with a probability over 99.8 %. Templates with few
shingles use windows of one, which never miss. A notice of fewer than five words is one shingle of its
own length. Matches count once enough of the template's shingles are
found in the text exactly.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slotlog.llm.frames import once
from slotlog.llm.license_texts import LICENSE_NOTICES

SHINGLE_WORDS = 5
WINDOW = 8  # shingles; windows of a text start at every half of it
BANDS = 4
# A template that has so many shingles holds a whole window of a text, wherever the notice begins.
LONG_TEMPLATE = WINDOW + WINDOW // 2 - 1
# Templates compared in one pass over the texts; more are taken in turns.
BLOCK_TEMPLATES = 50


def _words(text: str) -> Column:
    """A text's words in lower case, without punctuation."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, length: int) -> Column:
    """Hashes of every run of ``length`` words."""
    last = F.size(words) - length
    runs = F.sequence(F.lit(0), last)
    some = F.transform(runs, lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(length))))
    return F.when(last >= 0, some).otherwise(_hashes([]))


def _band_keys(shingles: Column, step: int) -> Column:
    """Keys of all windows that start ``step`` shingles apart, one for each band.

    A band flips some bits of the hashes, which puts them in another order, and takes the least.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size(shingles) - WINDOW, F.lit(0)) + step - 1, F.lit(step))

    def keys(band: int) -> Column:
        mask = F.xxhash64(F.lit(band))
        return F.transform(
            starts, lambda at: F.least(*(F.get(shingles, at + ahead).bitwiseXOR(mask) for ahead in range(WINDOW)))
        )

    return F.concat(*(keys(band) for band in range(BANDS)))


def _hashes(values: Iterable[int]) -> Column:
    """These numbers as one constant array."""
    values = list(values)
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<bigint>") if values else F.array().cast("array<bigint>")


def _templates(spark: SparkSession, notices: Mapping[str, str]) -> list[Row]:
    """Each notice's shingles, their ``length`` in words, and window keys; ``is_long`` tells which kind of window it uses."""
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in notices.items()))
    words = spark.range(1).select(F.inline(rows)).select("license", _words("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    sized = F.coalesce(*(F.when(length == n, _shingles(F.col("words"), n)) for n in range(1, SHINGLE_WORDS + 1)))
    hashed = words.select("license", length.alias("length"), F.array_distinct(sized).alias("shingles"))
    shingles, is_long = F.col("shingles"), F.size("shingles") >= LONG_TEMPLATE
    keys = F.when(is_long, F.array_distinct(_band_keys(shingles, 1))).otherwise(shingles)
    return hashed.select("license", "length", "shingles", is_long.alias("is_long"), keys.alias("keys")).collect()


def _found(words: Column, templates: list[Row], containment: float) -> Column:
    """The notices in a text: those whose windows it shares, then those it has enough shingles of.

    All templates have shingles of the same length.
    """
    short, long = ({key for row in templates if row["is_long"] == kind for key in row["keys"]} for kind in (False, True))
    columns = ("license", F.lit), ("keys", _hashes), ("shingles", _hashes)
    notices = F.array(*(F.struct(*(make(row[name]).alias(name) for name, make in columns)) for row in templates))

    def verified(shingles: Column, hits: Column) -> Column:
        retrieved = F.filter(notices, lambda notice: F.arrays_overlap(hits, notice["keys"]))
        scored = F.transform(
            retrieved,
            lambda n: F.struct(
                n["license"].alias("license"),
                (F.size(F.array_intersect(shingles, n["shingles"])) / F.size(n["shingles"])).alias("containment"),
            ),
        )
        return F.when(F.size(hits) > 0, F.filter(scored, lambda n: n["containment"] >= containment))

    def retrieved(shingles: Column) -> Column:
        hits = F.array_intersect(shingles, _hashes(short))
        if long:
            hits = F.concat(hits, F.array_intersect(_band_keys(shingles, WINDOW // 2), _hashes(long)))
        return once(hits, lambda found: verified(shingles, found))

    return once(_shingles(words, templates[0]["length"]), retrieved)


def _blocks(notices: Mapping[str, str]) -> Iterator[dict[str, str]]:
    names = list(notices)
    for at in range(0, len(names), BLOCK_TEMPLATES):
        yield {name: notices[name] for name in names[at : at + BLOCK_TEMPLATES]}


def license_matches(
    docs: DataFrame,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    doc_id: str = "doc_id",
    text: str = "text",
    containment: float = 0.8,
) -> DataFrame:
    """Notices found in each text: ``doc_id``, ``license``, ``containment``.

    ``containment`` is the share of a notice's five-word shingles that the text has, and reaches at least
    the value given. A notice of fewer than five words must be there as a whole. Null texts hold none.
    """
    templates = []
    for block in _blocks(notices):
        rows = _templates(docs.sparkSession, block)
        templates += [[row for row in rows if row["length"] == n] for n in sorted({row["length"] for row in rows})]
    none = F.array().cast("array<struct<license: string, containment: double>>")

    def found(words: Column) -> Column:
        return F.concat(none, *(F.coalesce(_found(words, same, containment), none) for same in templates))

    matches = docs.select(F.col(doc_id).alias("doc_id"), F.inline_outer(once(_words(text), found)))
    return matches.where("license is not null")
