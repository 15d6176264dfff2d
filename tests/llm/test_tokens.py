"""Check pre-tokens, token ids and token counts against the reference tokenizer libraries."""

import base64
import json
import random
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from leafledger.llm.arrays import flatten_bytes
from leafledger.llm.bpe import decode_ids, encode_and_decode, encode_texts
from leafledger.llm.pretokens import PreTokenizer, code_point_classes
from leafledger.llm.queries import find_tokenizer_file
from leafledger.llm.token_counts import count_tokens, load_counter
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents
from tests.support.tables import create_df, read_records

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "'''stmdrvellSé漢 \n\t\xa0\x1c1½.😀"


def build_tiktoken_encoding(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def texts(small_dir):
    rng = random.Random(0)
    code_points = (cp for cp in range(0, 0x33500, 3) if not 0xD800 <= cp < 0xE000)
    return [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_records(small_dir, "documents")),
        *("".join(rng.choices(EDGE_CASE_CHARS, k=30)) for _ in range(500)),
        "".join(f"a{chr(cp)}'s 1{chr(cp)}2" for cp in code_points),
        "".join(rng.choices("etaoinshr", k=20_000)),
        "a" * 9_001 + " " * 5_000 + "=" * 777 + "'s" * 300,
        "<|endoftext|>",
        "a  <|endoftext|><|endoftext|>'s <|endoftext| x",
    ]


@pytest.fixture(scope="module")
def pre_tokenizer():
    return PreTokenizer(code_point_classes())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), max_size=5))
def test_pre_tokenizer_matches_regex(pre_tokenizer, batch):
    pretokens = pre_tokenizer.split(*flatten_bytes(pa.array(batch, pa.string())))
    actual = [pretoken.decode() for pretoken in pretokens.spellings()[pretokens.codes]]
    for text, start, end in zip(batch, pretokens.offsets, pretokens.offsets[1:]):
        assert actual[start:end] == regex.findall(PRETOKENIZER_PATTERN, text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, texts, monkeypatch, name):
    monkeypatch.setattr("leafledger.llm.bpe._CACHE_BYTES", 50_000)
    reference_encoding = build_tiktoken_encoding(find_tokenizer_file(name))
    docs = make_documents(spark, texts, ["token_ids", "Decoded"]).coalesce(2)
    actual = encode_and_decode(docs, find_tokenizer_file(name))
    actual = collect_by_id(actual, "token_ids", "token_offsets", "decoded")
    for text, (ids, offsets, decoded) in zip(texts, actual, strict=True):
        assert ids == reference_encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
        assert (
            offsets
            == [0, *accumulate(map(len, reference_encoding.decode_tokens_bytes(ids)))][
                :-1
            ]
        )


def test_decodes_stored_ids_without_text_or_offsets(spark):
    rank_file = find_tokenizer_file("byte_bpe_50k.tiktoken")
    encoded_df = encode_texts(make_documents(spark, EDGE_CASE_TEXTS), rank_file).drop(
        "text", "token_offsets"
    )
    assert collect_by_id(decode_ids(encoded_df, rank_file), "decoded") == [
        (t or "").encode() for t in EDGE_CASE_TEXTS
    ]

    token_ids_df = create_df(
        spark, "n int, token_ids array<int>", [(0, None), (1, [64, None]), (2, [50256])]
    )
    assert collect_by_id(
        decode_ids(token_ids_df.filter("n < 2"), rank_file), "decoded"
    ) == [b"", b"a"]
    with pytest.raises(PythonException, match="50256 is not in the vocabulary"):
        decode_ids(token_ids_df, rank_file).collect()


def test_token_counts_match_tokenizers_library(spark, texts):
    tokenizer_file = find_tokenizer_file("byte_bpe_50k.json")
    expected = Tokenizer.from_file(str(tokenizer_file)).encode_batch(
        [text or "" for text in texts]
    )
    result_df = count_tokens(make_documents(spark, texts, ["n_tokens"]), tokenizer_file)
    assert collect_by_id(result_df, "n_tokens") == [
        len(encoding.ids) for encoding in expected
    ]


def test_fast_path_excludes_vocabulary_entries_unreachable_by_merges(tmp_path):
    config = json.loads(find_tokenizer_file("byte_bpe_50k.json").read_text())
    config["model"]["merges"].remove(["Ġ", "t"])
    tokenizer_file = tmp_path / "holed.json"
    tokenizer_file.write_text(json.dumps(config))
    counter = load_counter(tokenizer_file)
    assert b" and" in counter.whole and b" to" not in counter.whole
    n_tokens = counter.count(pa.array([b"to and to"])).field(0).to_pylist()
    assert (
        n_tokens
        == [len(Tokenizer.from_file(str(tokenizer_file)).encode("to and to").ids)]
        == [4]
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_counter(find_tokenizer_file("word_bpe_49k.json"))


def test_replaces_invalid_utf8_bytes(spark):
    docs = spark.sql("SELECT 0 AS doc_id, string(x'61ff') AS text")
    result_df = encode_and_decode(docs, find_tokenizer_file("byte_bpe_50k.tiktoken"))
    assert collect_by_id(result_df, "decoded") == ["a�".encode()]
