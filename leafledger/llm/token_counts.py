"""BPE token counting with a fast path for pre-tokens that encode as a single token.

Before any text is read, BPE merges are applied to each vocabulary string to find those that encode
as one token. A pre-token equal to one of them counts as 1, and only the rest are merged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from itertools import compress
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leafledger.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    row_sums,
    struct_array,
)
from leafledger.llm.columns import to_utf8_bytes, with_arrow_columns
from leafledger.llm.merges import PairMerger
from leafledger.llm.pretokens import PreTokenizer, code_point_classes


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizers library's count for a byte-level BPE JSON file.

    No tokens are added, truncated or padded, and a special token within a text counts as one. Null
    and empty texts count as 0, and long texts are counted in full. Rows are processed independently
    without a shuffle, so duplicates are preserved and empty input produces an empty result. Other
    columns pass through, but an existing ``n_tokens`` is overwritten. A tokenizer file with options
    that would change the count is rejected.
    """
    counter = load_counter(tokenizer_file)
    return with_arrow_columns(
        docs, to_utf8_bytes(text_column), counter.count, "n_tokens bigint"
    )


def load_counter(tokenizer_file: str | Path) -> TokenCounter:
    config = json.loads(Path(tokenizer_file).read_text("utf-8"))
    if not _is_plain_byte_bpe(config):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer.")
    vocab = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    merges = [
        r.split(" ") if isinstance(r, str) else r for r in config["model"]["merges"]
    ]
    merger = PairMerger(
        byte_ids=[vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        ranks={
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        made=[vocab[left + right] for left, right in merges],
    )
    special_tokens = [token["content"] for token in config["added_tokens"]]
    strings = [
        bytes(map(char_to_byte.get, token))
        for token in vocab
        if token not in special_tokens
    ]
    return TokenCounter(
        strings, special_tokens, merger, PreTokenizer(code_point_classes())
    )


def _is_plain_byte_bpe(config: Mapping[str, Any]) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: printable Latin-1 as is, other bytes from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


class TokenCounter:
    """Counts tokens within a task. ``whole`` holds the strings known to encode as one token."""

    def __init__(
        self,
        strings: list[bytes],
        special_tokens: Iterable[str],
        merger: PairMerger,
        pre_tokenizer: PreTokenizer,
    ):
        self._merger = merger
        self._pre_tokenizer = pre_tokenizer
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.whole = frozenset(
            compress(strings, self._count_merged(pa.array(strings)) == 1)
        )

    def count(self, texts: pa.Array) -> pa.StructArray:
        segments_per_text = [self._special.split(text) for text in texts.to_pylist()]
        n_segments = np.array(list(map(len, segments_per_text)))
        segments = pa.array(segments_per_text, pa.list_(pa.binary())).flatten()
        pre_tokens = self._pre_tokenizer.split(*flatten_bytes(segments))

        needs_merge = np.array(
            [pre_token not in self.whole for pre_token in pre_tokens.spellings()], bool
        )
        tokens_per_pre_token = np.ones(len(needs_merge), np.int64)
        tokens_per_pre_token[needs_merge] = self._count_merged(
            pre_tokens.distinct.filter(needs_merge)
        )
        tokens_per_segment = row_sums(
            tokens_per_pre_token[pre_tokens.codes], pre_tokens.offsets
        )
        n_special_tokens = n_segments - 1
        return struct_array(
            n_tokens=row_sums(tokens_per_segment, lengths_to_offsets(n_segments))
            + n_special_tokens
        )

    def _count_merged(self, pre_tokens: pa.Array) -> np.ndarray:
        return np.diff(self._merger.merge(pre_tokens)[1])
