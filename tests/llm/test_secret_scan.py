"""Tests for secret scanning. All credentials are fake."""

import random
import re
from hashlib import sha256

from leafledger.llm.queries import secret_spans
from leafledger.llm.secret_scan import scan_secrets
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, collect_by_id, write_tables
from tests.support.tables import create_df, read_records, rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def brute_force_scan(text):
    matches = sorted(
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in matches]


def test_base_spans_match_brute_force(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token=",
        "Secret",
        "API_KEY': '",
        "paſſwd=",
        " ",
        ": ",
        "AKIA",
        "Q7W2E9R",
    ]
    fragments += ["0f9e8d7c", "😀", "\n"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        LONG_TEXT + " token=0f9e8d7c6b5a49382716",
        "0f9e8d7c6b5a4938 " * 20_000,
    ]
    texts += [row["text"] for row in read_records(small_dir, "documents")]
    ids = range(len(texts))
    columns = {
        "doc_id": ids,
        "text": texts,
        "source": [None if n % 2 else "s" for n in ids],
    }
    actual = secret_spans(spark, write_tables(tmp_path, documents=columns))
    actual = collect_by_id(
        actual, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for text, (*counts, digest, spans) in zip(texts, actual, strict=True):
        expected = brute_force_scan(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind, *_ in BASE_RULES
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span[:4] not in ("live", "")
        ] == expected


def test_owner_count_distinguishes_examples_from_live_credentials(
    spark, like_a_cluster
):
    example_secret, live_secret, shared_secret = (
        f"token = '{prefix}Zq7Lw2Xv9Kp4'" for prefix in "abc"
    )
    opaque_token = "vnd_8Hs2Kq9Lm4Xw7Zp3Tc6Rb1Ny"
    copied_token = "vnd_1Aa2Bb3Cc4Dd5Ee6Ff7Gg8Hh"
    records = [
        (0, f"owner{n % 50}", f"repo{n}", f"{example_secret} {copied_token}")
        for n in range(600)
    ]
    records += [(1, "solo", f"repo{n % 20}", live_secret) for n in range(40)]
    records += [(2, "left", "repo", shared_secret), (2, None, None, shared_secret)]
    records += [
        (3, "solo", "repo", "password: changeme12345678"),
        (None, None, None, opaque_token),
    ]
    docs = create_df(spark, "doc_id int, org string, repo string, text string", records)
    docs = docs.selectExpr("*", "1 AS owner", "2 AS findings", "3 AS row_no")
    result_df = scan_secrets(docs, owner_column="org", repository_column="repo")
    assert result_df.count() == len(records)
    result_df = result_df.selectExpr("doc_id", "inline(findings)").distinct()
    columns = "doc_id", "kind", "value_start", "n_owners", "n_repositories", "verdict"
    assert rows(result_df, *columns) == [
        (None, "opaque", 0, 1, 1, "live"),
        (0, "assign", 9, 50, 600, "example"),
        (1, "assign", 9, 1, 20, "live"),
        (2, "assign", 9, 2, 2, "shared"),
        (3, "assign", 10, 1, 1, "weak"),
    ]
