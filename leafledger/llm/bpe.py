"""Byte-level BPE encoding and decoding using a tiktoken rank file, without special tokens.

All three operators work row by row and require no shuffle. Null or empty text produces no tokens,
long texts are not truncated, duplicate rows are preserved, and empty input produces empty output.
Other columns pass through unchanged, including nulls, unless an output column replaces them.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import as_column
from leafledger.llm.arrays import (
    TokenizedTexts,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from leafledger.llm.columns import to_utf8_bytes, with_arrow_columns
from leafledger.llm.merges import PairMerger
from leafledger.llm.pretokens import PreTokenizer, code_point_classes

_ENCODED_SCHEMA = "token_ids array<int>, token_offsets array<int>"
# Each task resets its merge cache once the cached pre-tokens total this many bytes.
_CACHE_BYTES = 2 << 20


def encode_texts(
    docs: DataFrame, rank_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, each token's starting byte offset in the text."""
    return with_arrow_columns(
        docs, to_utf8_bytes(text_column), _load_codec(rank_file).encode, _ENCODED_SCHEMA
    )


def decode_ids(
    df: DataFrame, rank_file: str | Path, ids_column: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` bytes. Null arrays and null ids yield no bytes; unknown ids raise."""
    ids = F.coalesce(F.array_compact(as_column(ids_column)), F.array()).cast(
        "array<int>"
    )
    return with_arrow_columns(df, ids, _load_codec(rank_file).decode, "decoded binary")


def encode_and_decode(
    docs: DataFrame, rank_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Run `encode_texts` and `decode_ids` in one pass, reusing the token offsets for decoding."""
    output_schema = f"{_ENCODED_SCHEMA}, decoded binary"
    return with_arrow_columns(
        docs,
        to_utf8_bytes(text_column),
        _load_codec(rank_file).round_trip,
        output_schema,
    )


def _load_codec(rank_file: str | Path) -> _Codec:
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return _Codec(ranks, PreTokenizer(code_point_classes()))


class _TokenBatch(NamedTuple):
    """A batch's flat token ids, their byte offsets, and the index of each text's first token."""

    ids: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    def columns(self) -> dict[str, pa.Array]:
        text_starts = np.repeat(
            self.byte_offsets[self.text_offsets[:-1]], np.diff(self.text_offsets)
        )
        relative_offsets = (self.byte_offsets[:-1] - text_starts).astype(np.int32)
        return {
            "token_ids": list_array(self.ids, self.text_offsets),
            "token_offsets": list_array(relative_offsets, self.text_offsets),
        }


class _Codec:
    """BPE codec. Two tokens merge if their concatenation is a token, whose id is the merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pre_tokenizer: PreTokenizer):
        id_to_token = {rank: token for token, rank in ranks.items()}
        all_ids = range(max(id_to_token) + 1)
        merge_ranks = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pre_tokenizer = pre_tokenizer
        self._merger = PairMerger(
            [ranks[bytes([byte])] for byte in range(256)], merge_ranks, all_ids
        )
        self._bytes, self._starts = flatten_bytes(
            pa.array([id_to_token.get(i, b"") for i in all_ids])
        )
        self._lengths = np.diff(self._starts)
        # A pre-token in the vocabulary maps directly to its id, even if merging would differ.
        self._vocabulary = {
            token: np.int32(rank).tobytes() for token, rank in ranks.items()
        }
        self._cache: dict[bytes, bytes] = {}
        self._cache_room = 0

    def encode(self, texts: pa.Array) -> pa.StructArray:
        return struct_array(**self._tokenize(texts).columns())

    def decode(self, id_lists: pa.Array) -> pa.StructArray:
        ids = id_lists.flatten().to_numpy()
        in_vocabulary = (
            (ids >= 0)
            & (ids < len(self._lengths))
            & (self._lengths.take(ids, mode="clip") > 0)
        )
        if not in_vocabulary.all():
            raise ValueError(
                f"Token id {ids[~in_vocabulary][0]} is not in the vocabulary."
            )
        text_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        tokens = _TokenBatch(ids, lengths_to_offsets(self._lengths[ids]), text_offsets)
        return struct_array(decoded=self._spell(tokens))

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        tokens = self._tokenize(texts)
        return struct_array(**tokens.columns(), decoded=self._spell(tokens))

    def _tokenize(self, texts: pa.Array) -> _TokenBatch:
        pre_tokens = self._pre_tokenizer.split(*flatten_bytes(texts))
        packed, offsets = flatten_bytes(
            pa.array(self._merge_cached(pre_tokens), pa.binary())
        )
        starts = offsets[pre_tokens.codes] // 4
        n_ids = np.diff(offsets)[pre_tokens.codes] // 4
        ids = np.frombuffer(packed, np.int32)[concat_ranges(starts, n_ids)]
        return _TokenBatch(
            ids,
            lengths_to_offsets(self._lengths[ids]),
            lengths_to_offsets(n_ids)[pre_tokens.offsets],
        )

    def _merge_cached(self, pre_tokens: TokenizedTexts) -> list[bytes]:
        """Return the token ids of each distinct pre-token, packed as 32-bit integers."""
        if self._cache_room <= 0:
            self._cache, self._cache_room = dict(self._vocabulary), _CACHE_BYTES
        cache_keys = pre_tokens.spellings()
        results = list(map(self._cache.get, cache_keys))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        uncached = pa.array(cache_keys[miss_indices], pa.binary())
        ids, offsets = self._merger.merge(uncached)
        packed = ids.tobytes()
        for i, (start, end) in zip(
            miss_indices, pairwise((4 * offsets).tolist()), strict=True
        ):
            results[i] = self._cache[cache_keys[i]] = packed[start:end]
        self._cache_room -= uncached.total_values_length
        return results

    def _spell(self, tokens: _TokenBatch) -> pa.Array:
        ids, byte_offsets, text_offsets = tokens
        byte_indices = np.repeat(
            self._starts[ids] - byte_offsets[:-1], self._lengths[ids]
        )
        byte_indices += np.arange(len(byte_indices))
        data = np.frombuffer(self._bytes, np.uint8)[byte_indices]
        return binary_array(data, byte_offsets[text_offsets])
