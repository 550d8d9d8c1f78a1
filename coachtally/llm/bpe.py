"""Byte-level BPE encoding and decoding as tree reductions over a monoid.

The encodings of two adjacent texts can be combined into the encoding of their concatenation, so a
text is split in half recursively and encoded from short leaves. Combining re-encodes a window
around the split point, extended on each side to a *safe boundary*: a position where the split
pattern ends a match regardless of context. BPE merges never cross matches, so the tokens outside
the window are final. Decoding uses the same tree reduction with concatenation.

Rows are processed independently, so there is no shuffle and failed tasks are safe to retry.
"""

import base64
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachtally.llm.batches import add_columns, list_array
from coachtally.llm.expressions import valid_text
from coachtally.operators.columns import quoted

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Unicode whitespace: Python's whitespace class minus the four information separators.
_WHITE_SPACE = r"[^\S\x1c-\x1f]"
# The pattern's lookahead overflows the regex engine's stack on very long whitespace runs.
_LONG_RUN = 1 << 16
_LONG_SPACE = re.compile(
    rf"(?<!{_WHITE_SPACE})({_WHITE_SPACE}{{{_LONG_RUN},}})(?={_WHITE_SPACE}|\Z)"
)

# A match contains one character class, apart from an optional leading space or apostrophe, and
# only whitespace uses lookahead. These class transitions therefore end a match in any context.
_SAFE_BOUNDARY = re.compile(r"L(?=[NO'S])|N(?=[LO'S])|O(?=[LNS])|'(?=[NS])")
_LAST_SAFE_BOUNDARY = re.compile(rf".*(?:{_SAFE_BOUNDARY.pattern})")
_INITIAL_WINDOW_SIZE = 16


class _CharacterClassMap(dict):
    """Maps code points to (L)etter, (N)umber, white(S)pace, apostrophe or (O)ther.

    Unassigned code points map to "?", since a newer Unicode version may define them as letters.
    """

    def __missing__(self, code_point: int) -> str:
        category = unicodedata.category(chr(code_point))
        if category[0] in "LN":
            self[code_point] = category[0]
        elif category == "Cn":
            self[code_point] = "?"
        else:
            self[code_point] = "S" if re.match(_WHITE_SPACE, chr(code_point)) else "O"
        return self[code_point]


_CHARACTER_CLASSES = _CharacterClassMap({ord("'"): "'"})


def read_ranks(path: str | os.PathLike | None = None) -> dict[bytes, int]:
    """Load a tiktoken rank file, by default `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    with open(path, "rb") as rank_file:
        entries = (line.split() for line in rank_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class Tokenizer:
    """A BPE tokenizer that encodes and decodes by tree reduction. It has no special tokens."""

    def __init__(self, ranks: dict[bytes, int], leaf_size: int = 1024):
        if leaf_size < 1:
            raise ValueError("a leaf holds at least one character or token")
        self.ranks, self.leaf_size = ranks, leaf_size
        self._mergers: dict[str, tiktoken.Encoding] = {}

    def __reduce__(self):
        return type(self), (self.ranks, self.leaf_size)

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_size:
            return self._merge(text)
        left = text[: len(text) // 2]
        right = text[len(text) // 2 :]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(
        self, left: str, left_ids: list[int], right: str, right_ids: list[int]
    ) -> list[int]:
        """Combine the token ids of `left` and `right` into the token ids of `left + right`."""
        start = _last_safe_boundary(left)
        end = _first_safe_boundary(right)
        prefix_end = len(left_ids) - self._tokens_over(left[start:], reversed(left_ids))
        suffix_start = self._tokens_over(right[:end], iter(right_ids))
        window_ids = self._merge(left[start:] + right[:end])
        return left_ids[:prefix_end] + window_ids + right_ids[suffix_start:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_size:
            return self._merger().decode_bytes(ids)
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def _tokens_over(self, text: str, ids: Iterator[int]) -> int:
        """Count the tokens from `ids` needed to cover the UTF-8 bytes of `text`."""
        remaining_bytes, count = len(text.encode()), 0
        while remaining_bytes:
            remaining_bytes -= len(self._merger().decode_single_token_bytes(next(ids)))
            count += 1
        return count

    def _merge(self, text: str) -> list[int]:
        """Encode a leaf or window: pre-tokenize with the split pattern, then merge by rank."""
        if len(text) < _LONG_RUN:
            return self._merger().encode_ordinary(text)
        encoders = self._merger(), self._merger(r"\s+")
        parts = enumerate(_LONG_SPACE.split(text))
        return [
            token
            for i, part in parts
            for token in encoders[i % 2].encode_ordinary(part)
        ]

    def _merger(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        if pattern not in self._mergers:
            self._mergers[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
            )
        return self._mergers[pattern]


def _last_safe_boundary(text: str) -> int:
    """Return the index of the last safe boundary in `text`, or 0 if there is none."""
    for width in _growing_windows(len(text)):
        if match := _LAST_SAFE_BOUNDARY.match(
            text[len(text) - width :].translate(_CHARACTER_CLASSES)
        ):
            return len(text) - width + match.end()
    return 0


def _first_safe_boundary(text: str) -> int:
    """Return the index of the first safe boundary in `text`, or its length if there is none."""
    for width in _growing_windows(len(text)):
        if match := _SAFE_BOUNDARY.search(text[:width].translate(_CHARACTER_CLASSES)):
            return match.end()
    return len(text)


def _growing_windows(length: int) -> Iterator[int]:
    width = _INITIAL_WINDOW_SIZE
    while width < length:
        yield width
        width *= 2
    yield length


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add or replace `token_ids`, passing through the `keep` columns (all by default).

    Every row is preserved, including duplicates. Null or empty text yields an empty list.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            _unpack_ids(
                [_pack_ids(tokenizer.encode(text)) for text in texts.to_pylist()]
            )
        ]

    return add_columns(
        documents, valid_text(text_column), encode_batch, "token_ids array<int>", keep
    )


def decode(
    rows: DataFrame,
    tokenizer: Tokenizer,
    *,
    ids_column: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode token ids into a binary `decoded` column. Null lists and null ids yield no bytes.

    The result may not be valid UTF-8, since a list can end mid-character. Unknown ids raise an
    error.
    """

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        decoded = [tokenizer.decode(ids.values.to_numpy().tolist()) for ids in id_lists]
        return [pa.array(decoded, pa.binary())]

    ids = F.array_compact(F.coalesce(quoted(ids_column), F.array()))
    return add_columns(rows, ids, decode_batch, "decoded binary", keep)


def round_trip(
    documents: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Encode and then decode each document in a single pass.

    Adds `token_ids`, `decoded` and `packed_ids`. The last stores the ids as little-endian unsigned
    32-bit integers, the format that a training data loader memory-maps.
    """

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        decoded, packed = [], []
        for ids in map(tokenizer.encode, texts.to_pylist()):
            decoded.append(tokenizer.decode(ids))
            packed.append(_pack_ids(ids))
        return [
            _unpack_ids(packed),
            pa.array(decoded, pa.binary()),
            pa.array(packed, pa.binary()),
        ]

    schema = "token_ids array<int>, decoded binary, packed_ids binary"
    return add_columns(
        documents, valid_text(text_column), round_trip_batch, schema, keep
    )


def _pack_ids(ids: list[int]) -> bytes:
    return np.fromiter(ids, "<u4", len(ids)).tobytes()


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed), "<i4")
    return list_array([len(row) // 4 for row in packed], pa.array(ids))
