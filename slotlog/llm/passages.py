"""Removing passages that occur more than once in a corpus, to the byte.

Every string of ``length`` bytes that starts at two or more places is repeated, and each byte that
such a string covers is removed. Sorting all suffixes would settle this, by prefix doubling: the
rank of a string of 2n bytes is the pair of ranks of its halves, so ranks of strings of 1, 2, 4, ...
bytes follow from each other, and positions drop out once their rank is unique.

Sorting every byte position at each doubling would move many times the corpus. Ranks here are
64-bit fingerprints, which double inside a task without a sort, and Spark ranks positions in three
steps at growing lengths, each only for positions whose last rank was not unique:

1. *Anchors*: of every string of ``length`` bytes, the start of its least 40-byte piece. Equal
   strings have equal anchors, and neighbouring strings mostly share one, so a position in about 80
   stands for all.
2. *Stretches*: all bytes covered by the strings that share an anchor. Equal stretches settle all of
   their strings at once, as in copies of a document.
3. *Strings* of the full length, where equal anchors lie in unequal stretches: the edges of repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlog.llm.frames import free_name, materialised, row_blocks, utf8_parts

ANCHOR_BYTES = 40
BLOCK_BYTES = 1 << 18
_LARGE_SHARE = 1000
_SHARES = 64
_PLACE_BITS = np.uint64(20)  # of a position within a block
_ODD = np.uint64(0x9E3779B97F4A7C15)  # multiplier of the fingerprints, with its inverse
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PIECES = pa.schema([(name, pa.int64()) for name in ("core", "full", "key", "region", "first", "last", "anchor")])
_REGIONS = pa.schema([("key", pa.int64()), ("region", pa.int64()), ("anchor", pa.int64()), ("bytes", pa.binary())])


def _piece_ranks(data: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the ``size`` bytes, a multiple of eight, from every position."""
    eight = np.ndarray(len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    count = max(len(data) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for ahead in range(0, size, 8):
        out += eight[ahead : ahead + count]
        out *= _ODD
        out ^= out >> np.uint64(32)
    return out


class _Strings:
    """Fingerprints of strings of any length, from the ranks of the pieces that start in them."""

    def __init__(self, ranks: np.ndarray):
        def powers(base: np.uint64) -> np.ndarray:
            out = np.full(len(ranks) + 1, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ranks * powers(_ODD)[:-1])])
        self.inverse = powers(_INVERSE)

    def between(self, first: np.ndarray, end: np.ndarray, *shape: np.ndarray) -> np.ndarray:
        """One fingerprint per range of pieces, mixed with further numbers."""
        out = (self.sums[end] - self.sums[first]) * self.inverse[first]
        for number in (end - first, *shape):
            out = (out ^ (out >> np.uint64(31))) * _ODD + number.astype(np.uint64)
        return (out ^ (out >> np.uint64(29))).view(np.int64)


def _least_in_window(values: np.ndarray, window: int) -> np.ndarray:
    """The least of every ``window`` values in a row."""
    count = len(values) - window + 1
    padded = np.full(-(-len(values) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, window)
    onward = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], onward[window - 1 : window - 1 + count])


def _stretches(data: np.ndarray, text_end: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of strings of ``length`` bytes with one anchor, none reaching beyond its text."""
    ranks = _piece_ranks(data, ANCHOR_BYTES)
    low_bits = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    keyed = (ranks & ~low_bits) | np.arange(len(ranks), dtype=np.uint64)
    anchors = (_least_in_window(keyed, length - ANCHOR_BYTES + 1) & low_bits).astype(np.int64)
    anchors[np.arange(length, len(data) + 1) > text_end[: len(anchors)]] = -1
    first = np.flatnonzero(np.diff(anchors, prepend=-2))
    last = np.append(first[1:], len(anchors)) - 1
    first, last = first[anchors[first] >= 0], last[anchors[first] >= 0]
    anchor = anchors[first]
    full = _Strings(ranks).between(first, last + length - ANCHOR_BYTES + 1, anchor - first)
    return {"core": ranks[anchor].view(np.int64), "full": full, "first": first, "last": last, "anchor": anchor}


def _text_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The stretches of every text, from rows of key and text."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        data, bounds = utf8_parts(batch.column(1))
        for low, high in row_blocks(bounds, BLOCK_BYTES):
            for begin in range(bounds[low], bounds[high] - length + 1, BLOCK_BYTES):
                end = min(begin + BLOCK_BYTES + length - 1, bounds[high])
                sizes = np.diff(np.clip(bounds[low : high + 1], begin, end))
                found = _stretches(data[begin:end], np.repeat(bounds[low + 1 : high + 1] - begin, sizes), length)
                row = np.searchsorted(bounds, found["first"] + begin, "right") - 1
                for column in ("first", "last", "anchor"):
                    found[column] += begin - bounds[row]
                yield pa.RecordBatch.from_pydict({**found, "key": keys[row], "region": np.zeros_like(row)}, _PIECES)


def _with_counts(pieces: DataFrame, counts: DataFrame, *by: str) -> DataFrame:
    """``pieces`` with the row of ``counts`` for their group; those of no counted group drop out.

    A passage found everywhere makes one group of a large share of all pieces. Groups with over a
    thousandth of the counted pieces, so fewer than a thousand, are dealt out over many tasks.
    """
    counts = materialised(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    large = [row[0] for row in counts.where(F.col("n") * _LARGE_SHARE > total).select(by[-1]).collect()]
    is_large = F.col(by[-1]).isin(large) if large else F.lit(False)
    share = F.when(is_large, F.pmod(F.xxhash64("key", "first"), F.lit(_SHARES))).otherwise(0).cast("int")
    shares = F.when(is_large, F.sequence(F.lit(0), F.lit(_SHARES - 1))).otherwise(F.array(F.lit(0)))
    return pieces.withColumn("share", share).join(counts.withColumn("share", F.explode(shares)), [*by, "share"])


def _compare(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pieces that are repeated as a whole, and those that may still hold repeated strings.

    A piece stands for the strings starting from ``first`` to ``last``. ``core`` ranks bytes that all
    of these share, ``full`` all bytes they cover. A piece with a core of its own holds no repeat and
    drops out. Where cores are equal but not all pieces are, those without an equal stay open, and of
    equal ones one does, as a witness for the others.
    """
    ends = F.min("full").alias("low"), F.max("full").alias("high")
    cores = pieces.groupBy("core").agg(F.count("*").alias("n"), *ends).where("n > 1")
    shared = materialised(_with_counts(pieces, cores, "core").select(*pieces.columns, (F.col("low") != F.col("high")).alias("mixed")))
    mixed, place = shared.where("mixed"), F.struct("key", "first")
    kinds = mixed.groupBy("core", "full").agg(F.count("*").alias("n"), F.min(place).alias("witness"))
    is_open = (F.col("witness") == place).alias("open")
    columns = "key", "region", "first", "last", "anchor"
    compared = materialised(_with_counts(mixed, kinds, "core", "full").select(*columns, (F.col("n") > 1).alias("repeated"), is_open))
    repeated = shared.where("not mixed").select(*columns).union(compared.where("repeated").select(*columns))
    return repeated, compared.where("open").select(*columns)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every open place, from rows of key, region, bytes and places."""
    for batch in batches:
        for at in range(batch.num_rows):
            key, region, data, places = (column[at].as_py() for column in batch.columns)
            cuts = [data[p["first"] - region : p["last"] - region + length] for p in places]
            columns = {"region": [p["first"] for p in places], "anchor": [p["anchor"] for p in places]}
            yield pa.RecordBatch.from_pydict({"key": [key] * len(cuts), **columns, "bytes": cuts}, _REGIONS)


def _cells(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[pa.RecordBatch]:
    """Regions cut into pieces of up to ``size`` strings, aligned to their anchors."""
    for batch in batches:
        key, region, anchor = (batch.column(i).to_numpy() for i in range(3))
        data, bounds = utf8_parts(batch.column(3))
        for low, high in row_blocks(bounds, BLOCK_BYTES):
            edges = bounds[low : high + 1] - bounds[low]
            strings = np.diff(edges) - length + 1
            row = np.repeat(np.arange(high - low), strings)
            at = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            ahead = (anchor - region)[low:high]
            cell = (at - ahead[row]) // size
            begins = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(cell, prepend=0) != 0))
            ends = np.append(begins[1:], len(row)) - 1
            row, first, last = row[begins], at[begins], at[ends]
            grid = cell[begins] * size + ahead[row]
            ranked = _Strings(_piece_ranks(data[bounds[low] : bounds[high]], 8))
            base = edges[row]
            core = ranked.between(base + grid + size - 1, base + grid + length - 7)
            full = ranked.between(base + first, base + last + length - 7, first - grid)
            row += low
            places = {"key": key[row], "region": region[row], "first": first + region[row], "last": last + region[row]}
            yield pa.RecordBatch.from_pydict({"core": core, "full": full, "anchor": anchor[row], **places}, _PIECES)


def _places(pieces: DataFrame, *by: str) -> DataFrame:
    """The pieces of one text or region in a list, which is never longer than its bytes."""
    return pieces.groupBy(*by).agg(F.collect_set(F.struct("first", "last", "anchor")).alias("places"))


def repeated_places(rows: DataFrame, length: int) -> DataFrame:
    """Per ``key``, where strings start that occur again: ``key``, ``places``.

    ``rows`` has a long ``key``, shared only by identical rows, and a ``text``. A place stands for
    all strings starting from its ``first`` to its ``last`` byte.
    """
    pieces, regions = ", ".join(f"{f.name} long" for f in _PIECES), "key long, region long, anchor long, bytes binary"
    repeated, still_open = _compare(rows.mapInArrow(lambda b: _text_stretches(b, length), pieces))
    source = rows.select("key", F.lit(0).cast("long").alias("region"), F.col("text").cast("binary").alias("bytes"))
    for size in (8, 1):
        held = source.join(_places(still_open, "key", "region"), ["key", "region"])
        held = held.select("key", "region", "bytes", "places")
        source = materialised(held.mapInArrow(lambda b: _cut(b, length), regions))
        more, still_open = _compare(source.mapInArrow(lambda b, s=size: _cells(b, length, s), pieces))
        repeated = repeated.union(more)
    return materialised(_places(repeated, "key"))


def cut_repeats(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with a struct column ``cut``: what is left of each text once repeats are removed.

    ``cut`` has the remaining bytes joined up (``kept``), the number of bytes removed (``n_removed``)
    and of separate runs they formed (``n_spans``). A repeat may lie in the same text and overlap
    itself; a null text counts as empty, and texts shorter than ``length`` stay whole. ``columns``
    tell rows with equal texts apart. A column ``cut`` in ``docs`` gives way.
    """
    if length < ANCHOR_BYTES + 8:
        raise ValueError(f"repeats must have at least {ANCHOR_BYTES + 8} bytes")

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for value, spots in zip(texts, places):
            data, out, end, runs = (value.as_py() or "").encode(), [], 0, 0
            for first, last in sorted((p["first"], p["last"]) for p in spots.as_py() or ()):
                if first > end or not runs:
                    out.append(data[end:first])
                    runs += 1
                end = max(end, last + length)
            out.append(data[end:])
            kept.append(b"".join(out))
            removed.append(len(data) - len(kept[-1]))
            spans.append(runs)
        arrays = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        return pa.StructArray.from_arrays(arrays, ["kept", "n_removed", "n_spans"])

    docs = docs.drop("cut")
    key, places = free_name(docs, "text_key"), free_name(docs, "places")
    keyed = docs.withColumn(key, F.xxhash64(F.coalesce(text, F.lit("")), *columns))
    long_enough = keyed.where(F.octet_length(text) >= length)
    found = repeated_places(long_enough.select(F.col(key).alias("key"), F.col(text).alias("text")), length)
    joined = keyed.join(found.select(F.col("key").alias(key), F.col("places").alias(places)), key, "left")
    return joined.select(*docs.columns, cut(text, places).alias("cut"))


def whole_characters(data: str | Column) -> Column:
    """UTF-8 bytes as text, without the parts of characters that were cut in two."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        texts = [None if value is None else value.decode(errors="ignore") for value in values.to_pylist()]
        return pa.array(texts, pa.string())

    return decode(data)
