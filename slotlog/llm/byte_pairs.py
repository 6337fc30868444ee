"""Byte-level byte-pair encoding of texts, and decoding, with Spark's own functions.

A text is split into words by a pattern. Each word starts as its single bytes; the two neighbours
whose joined bytes have the least rank merge, again and again, until no joined pair has a rank. The
ranks of what is left are the token ids.

Merging is a fold over the bytes of one word, which is worth doing only once for each distinct word:

* The most common words of the corpus, a bounded number, are counted and encoded first. Together
  with the ranks they are literals of the query, so no text is shuffled.
* Any other word is merged where it stands.

Ranks are of byte strings, but Spark's text functions need characters. Within this module each byte
is therefore the character with its number (ISO 8859-1).
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlog.llm.frames import materialised, once

# Contractions, then letters, numbers or other signs with a space before them, then white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_COMMON_WORDS = 1 << 18
LONGEST_COMMON_WORD = 64
_NO_RANK = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of byte strings from a file with a base64 string and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def words_of(text: str | Column) -> Column:
    """The words of a text, which joined up give the text again; none if it is null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"(?U){WORD_PATTERN}"), F.lit(0)), F.array().cast("array<string>"))


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


class _Table:
    """A literal map of strings to values.

    Spark looks through a map from its start, so there is one small map for each hash value.
    """

    def __init__(self, pairs: DataFrame, kind: str, slots: int = 1 << 13):
        """``pairs`` has the columns ``key`` and ``value`` and a bounded number of rows."""
        self.slots = slots
        maps = [{} for _ in range(slots)]
        for slot, key, value in pairs.select(_slot(F.col("key"), slots), "key", "value").collect():
            maps[slot][key] = value
        self.literal = F.from_json(F.lit(json.dumps(maps)), f"array<map<string, {kind}>>")

    def value(self, maps: Column, key: Column) -> Column:
        """The value of ``key`` or null; ``maps`` is the literal."""
        return F.element_at(F.get(maps, _slot(key, self.slots)), key)


def _merged(word: Column, rank: Callable[[Column], Column]) -> Column:
    """The ranks of the pieces that a word ends up in."""
    none, rest = F.array().cast("array<int>"), F.lit(_NO_RANK)

    def joined_ranks(parts: Column) -> Column:
        size = F.size(parts)
        pairs = F.zip_with(F.slice(parts, 1, size - 1), F.slice(parts, 2, size), lambda a, b: F.concat(a, b))
        return F.transform(pairs, rank)

    def merge(state: Column, at: Column) -> Column:
        parts, ranks = state["parts"], state["ranks"]

        def put(piece: Column) -> Column:
            before = F.when(at > 1, F.array(rank(F.concat(F.get(parts, at - 2), piece)))).otherwise(none)
            after = F.when(at < F.size(ranks), F.array(rank(F.concat(piece, F.get(parts, at + 1))))).otherwise(none)
            return F.struct(
                F.concat(F.slice(parts, 1, at - 1), F.array(piece), F.slice(parts, at + 2, rest)).alias("parts"),
                F.concat(F.slice(ranks, 1, F.greatest(at - 2, F.lit(0))), before, after, F.slice(ranks, at + 2, rest)).alias("ranks"),
            )

        return once(F.concat(F.get(parts, at - 1), F.get(parts, at)), put)

    def step(state: Column, _: Column) -> Column:
        def at_least(least: Column) -> Column:
            place = F.array_position(state["ranks"], least).cast("int")
            return F.when(least < _NO_RANK, once(place, lambda at: merge(state, at))).otherwise(state)

        return once(F.array_min(state["ranks"]), at_least)

    single = F.split(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), "")
    start = once(single, lambda parts: F.struct(parts.alias("parts"), joined_ranks(parts).alias("ranks")))
    return F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), start, step, lambda end: F.transform(end["parts"], rank))


class BytePairs:
    """Encodes and decodes texts by the given ranks.

    Without :meth:`learn_common_words` every word is merged where it stands, which gives the same ids.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self.ranks = _Table(spark.createDataFrame([(piece.decode("latin-1"), rank) for piece, rank in ranks.items()], "key string, value int"), "int")
        pieces = {rank: piece.hex() for piece, rank in ranks.items()}
        self.pieces = F.split(F.lit(",".join(pieces.get(i, "") for i in range(max(pieces, default=0) + 1))), ",")
        self.common = None

    def _ids(self, word: Column, ranks: Column) -> Column:
        """The ids of a word, joined by spaces."""
        rank = lambda piece: F.coalesce(self.ranks.value(ranks, piece), F.lit(_NO_RANK))
        return F.array_join(_merged(word, rank).cast("array<string>"), " ")

    def learn_common_words(self, docs: DataFrame, text: str = "text", most: int = MOST_COMMON_WORDS) -> BytePairs:
        """Encode the words found in the most texts ahead, at most ``most`` of them."""
        words = docs.select(F.explode(F.array_distinct(words_of(text))).alias("key"))
        counts = materialised(words.where(F.octet_length("key") <= LONGEST_COMMON_WORD).groupBy("key").count())
        size = F.floor(F.log2("count") * 8)
        taken, least = 0, None
        for row in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect(), reverse=True):
            taken += row["n"]
            if taken > most:
                break
            least = row["size"]
        common = counts.where(size >= least) if least is not None else counts.limit(0)
        spread = common.select("key").repartition(docs.sparkSession.sparkContext.defaultParallelism)
        self.common = _Table(spread.select("key", once(self.ranks.literal, lambda ranks: self._ids(F.col("key"), ranks)).alias("value")), "string")
        return self

    def encode(self, text: str | Column) -> Column:
        """The token ids of a text as an array of integers; none for a null or empty text."""
        def all_ids(ranks: Column, common: Column | None) -> Column:
            def ids(word: Column) -> Column:
                if common is None:
                    return self._ids(word, ranks)
                return F.coalesce(self.common.value(common, word), self._ids(word, ranks))

            return F.transform(words_of(text), ids)

        with_ranks = (lambda ranks: once(self.common.literal, lambda common: all_ids(ranks, common))) if self.common else (lambda ranks: all_ids(ranks, None))
        joined = F.array_join(once(self.ranks.literal, with_ranks), " ")
        numbers = lambda ids: F.when(ids == "", F.array().cast("array<int>")).otherwise(F.split(ids, " ").cast("array<int>"))
        return once(joined, numbers)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that token ids stand for. Pieces may end within a character, so this is no text."""
        return F.unhex(F.array_join(once(self.pieces, lambda pieces: F.transform(ids, lambda i: F.get(pieces, i))), ""))
