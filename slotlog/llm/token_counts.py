"""Token counts that follow edits without encoding a text anew.

A byte-pair tokenizer first splits a text into pieces and encodes each by itself, so a text's count is the sum
over its pieces. They are kept in blocks, and a segment tree over the blocks holds sums of characters and
tokens. An edit finds its place by descending the tree, encodes pieces from just before it until the split meets
an old boundary again, and updates the sums above the blocks it touched.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_PIECES = 64
# Splitting a piece off looks at most at this many characters behind it.
LOOK_AHEAD = 2
_COUNTS = "n_tokens long, chars binary, tokens binary, blocks binary"
_COUNTS_TYPE = pa.struct([("n_tokens", pa.int64()), ("chars", pa.binary()), ("tokens", pa.binary()), ("blocks", pa.binary())])


class _Counter(dict):
    """Tokens of a piece, remembered."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> int:
        if len(self) > 100_000:
            self.clear()
        count = self[piece] = len(self.encode(piece))
        return count


@cache
def _counter(ranks_path: str) -> _Counter:
    """The counter of this process for a file of ranks."""
    return _Counter(ranks_path)


_split = regex.compile(PATTERN)


class CountTree:
    """A text's pieces in blocks, with sums of their characters and tokens."""

    def __init__(self, chars: list[int], tokens: list[int], sizes: list[int]):
        ends = np.cumsum(sizes).tolist()
        self.blocks = [(chars[end - size : end], tokens[end - size : end]) for end, size in zip(ends, sizes)]
        self.width = 1 << max(len(self.blocks) - 1, 0).bit_length()
        self.sums = [(0, 0)] * self.width + [(sum(c), sum(t)) for c, t in self.blocks]
        self.sums += [(0, 0)] * (2 * self.width - len(self.sums))
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    @staticmethod
    def of(text: str, counter: _Counter) -> CountTree:
        pieces = _split.findall(text)
        sizes = [min(BLOCK_PIECES, len(pieces) - at) for at in range(0, len(pieces), BLOCK_PIECES)]
        return CountTree([len(p) for p in pieces], [counter[p] for p in pieces], sizes or [0])

    def _add_up(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    def _update(self, block: int) -> None:
        chars, tokens = self.blocks[block]
        node = self.width + block
        self.sums[node] = sum(chars), sum(tokens)
        while node := node // 2:
            self._add_up(node)

    @property
    def n_tokens(self) -> int:
        return self.sums[1][1]

    def _find(self, char: int) -> tuple[int, int, int]:
        """The piece that holds a character, or the end of the text: its block, place in it, and start."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if char >= start + self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        block, at = node - self.width, 0
        chars = self.blocks[block][0]
        while at < len(chars) and char >= start + chars[at]:
            start += chars[at]
            at += 1
        return block, at, start

    def edit(self, text: str, start: int, length: int, new: str, counter: _Counter) -> tuple[str, int]:
        """Replace characters of ``text``, whose counts these are: the new text and the pieces encoded."""
        start = min(max(start, 0), len(text))
        length = min(max(length, 0), len(text) - start)
        changed = text[:start] + new + text[start + length :]
        shift, last = len(new) - length, start + len(new)
        first, at, begin = self._find(max(start - LOOK_AHEAD, 0))
        block, old_at, old = first, at, begin
        pieces, end = [], begin
        for match in _split.finditer(changed, begin):
            if end >= last:
                while old < end - shift or old < start + length:
                    while old_at == len(self.blocks[block][0]):
                        block, old_at = block + 1, 0
                    old += self.blocks[block][0][old_at]
                    old_at += 1
                if old == end - shift:
                    break
            pieces.append(match[0])
            end = match.end()
        else:
            block, old_at = len(self.blocks) - 1, len(self.blocks[-1][0])
        kept_chars, kept_tokens = (part[old_at:] for part in self.blocks[block])
        chars, tokens = self.blocks[first]
        here = chars[:at] + [len(p) for p in pieces], tokens[:at] + [counter[p] for p in pieces]
        for emptied in range(first + 1, block + 1):
            self.blocks[emptied] = [], []
        self.blocks[first] = here[0] + kept_chars, here[1] + kept_tokens
        for touched in range(first, block + 1):
            self._update(touched)
        return changed, len(pieces)

    def packed(self) -> dict[str, object]:
        """The tree as column values."""
        columns = {
            "chars": [n for chars, _ in self.blocks for n in chars],
            "tokens": [n for _, tokens in self.blocks for n in tokens],
            "blocks": [len(chars) for chars, _ in self.blocks],
        }
        packed = {name: np.array(values, np.uint32) for name, values in columns.items()}
        for name in ("chars", "tokens"):  # in as few bytes each as the largest needs
            packed[name] = packed[name].astype(np.min_scalar_type(packed[name].max(initial=0)))
        return {"n_tokens": self.n_tokens, **{name: values.tobytes() for name, values in packed.items()}}

    @staticmethod
    def unpacked(row: dict[str, bytes]) -> CountTree:
        sizes = np.frombuffer(row["blocks"], np.uint32).tolist()
        pieces = max(sum(sizes), 1)
        chars, tokens = (np.frombuffer(row[n], f"<u{len(row[n]) // pieces or 1}").tolist() for n in ("chars", "tokens"))
        return CountTree(chars, tokens, sizes)


def count_tokens(text: str | Column, ranks_path: str) -> Column:
    """A struct column with a text's tokens, ``n_tokens``, and the tree that ``apply_edits`` continues from.

    ``ranks_path`` is a file of token ranks that every executor can open. A null text counts as empty.
    """

    @F.arrow_udf(_COUNTS)
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(ranks_path)
        return pa.array([CountTree.of(text.as_py() or "", counter).packed() for text in texts], _COUNTS_TYPE)

    return count(text)


def apply_edits(text: str | Column, counts: str | Column, edits: str | Column, ranks_path: str) -> Column:
    """A struct column: the edited ``text``, its ``counts``, and how many pieces were encoded for it.

    ``edits`` is an array of structs with ``start`` and ``length`` of the characters to replace and the new
    ``text``, each meant for the text as the one before left it. Places beyond the text mean its end, null
    edits change nothing.
    """

    @F.arrow_udf(f"text string, counts struct<{_COUNTS.replace(' ', ': ').replace(',: ', ', ')}>, n_encoded long")
    def change(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        counter, out = _counter(ranks_path), []
        for text, tree, wanted in zip(texts, trees, changes):
            value, held, encoded = text.as_py() or "", CountTree.unpacked(tree.as_py()), 0
            for one in wanted.as_py() or ():
                if one and None not in one.values():
                    value, pieces = held.edit(value, one["start"], one["length"], one["text"], counter)
                    encoded += pieces
            out.append({"text": value, "counts": held.packed(), "n_encoded": encoded})
        return pa.array(out, pa.struct([("text", pa.string()), ("counts", _COUNTS_TYPE), ("n_encoded", pa.int64())]))

    return change(text, counts, edits)
