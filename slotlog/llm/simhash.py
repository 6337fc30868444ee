"""Near-duplicate texts by SimHash, found with Golay-code fuzzy hashing.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its word
shingles, so similar texts differ in few bits. Texts are linked if their fingerprints differ in at
most three bits, and linked texts form groups.

To find such pairs without comparing all, a fingerprint is cut into three segments. The binary
Golay code maps every 23-bit word to one codeword within three bits, and a word that differs from
another in one bit always shares a codeword with it among the at most six codewords near either.
Three differing bits leave one segment clean and another with at most one error, or one error in
each segment; each case gives a few keys of 33 bits and more that both fingerprints must share.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlog.llm.components import connected_components
from slotlog.llm.frames import materialised

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each segment
LINK_BITS = 3  # the segment keys find every pair up to this distance
GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = _WORD.findall(text.encode().translate(_LOWER)) if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    last = ends[shingle_words - 1 :] or ends[-1:]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip([0, *ends], last)), np.uint64, len(last)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of a text's word shingles, as a long.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle counts as one shingle; a text that is null or has no word gets 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprint(text)


def _remainders(words: np.ndarray) -> np.ndarray:
    """Each 23-bit word modulo the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _error_patterns() -> np.ndarray:
    """For each remainder, the pattern of at most three bits that leaves it."""
    bits = 1 << np.arange(23)
    pairs = [a | b for a, b in itertools.combinations(bits, 2)]
    triples = [a | b | c for a, b, c in itertools.combinations(bits, 3)]
    patterns = np.array([0, *bits, *pairs, *triples], np.int64)
    table = np.zeros(2048, np.int64)
    table[_remainders(patterns)] = patterns
    return table


def near_codewords(words: np.ndarray, width: int) -> np.ndarray:
    """Six columns: the numbers of the codewords nearest to each word and to its one-bit neighbours.

    Columns beyond a word's distinct codewords are -1. Two words of ``width`` bits at distance one
    or less always share a number.
    """
    errors = _error_patterns()
    around = words[:, None] ^ np.array([0, *(1 << np.arange(width))])
    near = np.sort((around ^ errors[_remainders(around)]) >> 11, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    return -np.sort(-near, axis=1)[:, :6]


def _segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every key of every fingerprint."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1 << 14):
            prints = batch.column(0).slice(at, 1 << 14).to_numpy()
            parts = [(prints >> first) & ((1 << width) - 1) for first, width in SEGMENTS]
            near = [near_codewords(part, width) for part, (_, width) in zip(parts, SEGMENTS)]
            families = [
                np.where(near[b] >= 0, parts[a][:, None] << 12 | near[b], -1)
                for a, b in itertools.permutations(range(3), 2)
            ]
            both = (near[0][:, :, None] << 12 | near[1][:, None, :]).reshape(len(prints), -1)
            real = ((near[0] >= 0)[:, :, None] & (near[1] >= 0)[:, None, :]).reshape(len(prints), -1)
            halves = (parts[2] & 0x7FF, parts[2] >> 11)
            families += [np.where(real, both << 11 | half[:, None], -1) for half in halves]
            for number, keys in enumerate(families):
                row, column = np.nonzero(keys >= 0)
                yield pa.RecordBatch.from_pydict({"key": keys[row, column] << 3 | number, "print": prints[row]})


def _forest(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one bucket as all its pairs within ``bits`` would."""
    links, waiting = [], prints
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            here = reached.pop()
            close = np.bitwise_count((waiting ^ here).view(np.uint64)) <= bits
            links += [(here, other) for other in waiting[close]]
            reached += list(waiting[close])
            waiting = waiting[~close]
    return links


def _bucket_links(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links within buckets of equal keys, from rows sorted by key."""
    keys = prints = np.zeros(0, np.int64)
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
        else:
            whole = len(keys)
        now, here = keys[:whole], prints[:whole]
        keys, prints = keys[whole:], prints[whole:]
        starts = np.flatnonzero(np.diff(now, prepend=-1))
        sizes = np.diff(np.append(starts, whole))
        two = starts[sizes == 2]
        close = two[np.bitwise_count((here[two] ^ here[two + 1]).view(np.uint64)) <= bits]
        links = [np.stack([here[close], here[close + 1]], 1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            links.append(np.array(_forest(here[start : start + size], bits), np.int64).reshape(-1, 2))
        found = np.unique(np.sort(np.concatenate(links), axis=1), axis=0)
        yield pa.RecordBatch.from_pydict({"a": found[:, 0], "b": found[:, 1]})


def fingerprint_links(prints: DataFrame, bits: int = LINK_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints of a one-column table.

    They connect exactly the fingerprints that all pairs at ``bits`` or fewer differing bits would
    connect; within a bucket of shared keys only as many links are made as it takes for that.
    """
    if not 0 <= bits <= LINK_BITS:
        raise ValueError(f"segment keys find pairs of up to {LINK_BITS} differing bits")
    keys = prints.mapInArrow(_segment_keys, "key long, print long")
    ordered = keys.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(lambda batches: _bucket_links(batches, bits), "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, bits: int = LINK_BITS
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id of all documents reached over links, the document's own
    included; ids may be null or repeated, and it is null only where no linked row has an id.
    Copies share one fingerprint, so a group of copies costs one entry however large it is.
    """
    rows = materialised(docs.select(F.col(doc_id).alias("doc_id"), simhash(text, shingle_words).alias("fingerprint")))
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(prints.select("fingerprint"), bits))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(least, "root").select(F.col("fingerprint").alias("print"), "component_id")
    return rows.join(groups, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")
