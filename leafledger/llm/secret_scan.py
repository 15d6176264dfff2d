"""Detect credentials, and classify them as live or examples by how many owners share them.

A key from a tutorial appears under many owners. A leaked key appears under a single owner, possibly
in many of that owner's repositories. Candidates are therefore hashed, and their distinct owners and
repositories are counted across the corpus. The scan outputs hashes and offsets, never raw secrets.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafledger.frames import as_column
from leafledger.llm.columns import text_or_empty
from leafledger.operators.joins import lookup
from leafledger.runtime import materialize


class SecretRule(NamedTuple):
    """A regex rule that selects leftmost, non-overlapping matches with a ``min_length`` value size.

    The value is capture group ``group``, which must end where the match ends. A ``tentative`` rule
    is too broad to trust on its own: its matches are reported only if classified as 'live'.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Any long contiguous token, regardless of vendor.
OPAQUE_TOKEN_RULE = SecretRule("opaque", r"(?<![\w+-])[\w+-]{24,}", tentative=True)

_MIN_DISTINCT_CHARACTERS = 8
# Substrings commonly found in placeholder keys.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|123456|abcdef"
)


def scan_secrets(
    docs: DataFrame,
    *,
    owner_column: str,
    repository_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: Sequence[SecretRule] = (*BASE_RULES, OPAQUE_TOKEN_RULE),
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start, then by rule.

    A finding contains its ``kind``, the zero-based code point offsets ``start``, ``value_start``
    and ``end``, the ``value_sha256``, ``n_owners``, ``n_repositories`` and a ``verdict``:

    - 'example': at least ``example_owners`` owners have the value, or at least two owners have it
      across ``example_repositories`` or more repositories.
    - 'shared': more than one owner has it.
    - 'live': one owner has it, and it mixes letters and digits like a generated key.
    - 'weak': one owner has it, but it looks like a word, a number or a placeholder.

    Null and empty texts have no findings, and long texts are not truncated. Null counts as one
    owner, and as one repository per owner. Duplicate rows each get their findings but are counted
    once. Empty input produces an empty result, and no other columns are read.
    """
    texts = docs.select(
        *(as_column(name) for name in (id_column, owner_column, repository_column)),
        text_or_empty(text_column),
    ).toDF("doc_id", "owner", "repository", "text")
    scanned = texts.withColumns(
        {
            "matches": F.array(*map(_extract_matches, rules)),
            "row_no": F.monotonically_increasing_id(),
        }
    )
    scanned = materialize(scanned.drop("text"), "matches")

    candidates = materialize(_locate_candidates(scanned, rules), "candidates")
    repos_per_owner = candidates.groupBy("value_sha256", "owner").agg(
        F.expr("count(DISTINCT struct(repository)) AS n")
    )
    ownership_counts = repos_per_owner.groupBy("value_sha256").agg(
        F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories")
    )
    verdict_sql = f"""CASE WHEN n_owners >= {example_owners} THEN 'example'
                       WHEN n_owners > 1 AND n_repositories >= {example_repositories} THEN 'example'
                       WHEN n_owners > 1 THEN 'shared'
                       WHEN looks_generated THEN 'live' ELSE 'weak' END"""
    finding_sql = """struct(start, rule_no, kind, value_start, end, value_sha256,
                        n_owners, n_repositories, verdict)"""
    findings = (
        lookup(candidates, ownership_counts, ["value_sha256"], ["row_no", "start"])
        .withColumn("verdict", F.expr(verdict_sql))
        .filter("verdict = 'live' OR NOT tentative")
        .groupBy("row_no")
        .agg(F.expr(f"sort_array(collect_list({finding_sql})) AS findings"))
    )
    joined = scanned.join(materialize(findings, "findings"), "row_no", "left")
    return joined.selectExpr("doc_id", "coalesce(findings, array()) AS findings")


def _extract_matches(rule: SecretRule) -> Column:
    """Extract each match with its gap from the previous one, as Spark returns no match offsets."""
    pattern = F.lit(rule.pattern)

    def summarize_match(match: Column) -> Column:
        value = match["value"]
        looks_generated = (
            value.rlike("[0-9]")
            & value.rlike("[A-Za-z]")
            & ~value.rlike(_PLACEHOLDER_PATTERN)
            & (F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS)
        )
        return F.struct(
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("length"),
            F.length(value).alias("value_length"),
            F.sha2(value, 256).alias("value_sha256"),
            looks_generated.alias("looks_generated"),
        )

    raw_matches = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    return F.when(F.rlike("text", pattern), F.transform(raw_matches, summarize_match))


def _locate_candidates(scanned: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Compute match offsets with a running sum, and drop matches whose value is too short."""
    doc_columns = ["row_no", "owner", "repository"]
    per_rule = scanned.select(
        *doc_columns, F.posexplode("matches").alias("rule_no", "matches")
    )
    matches = per_rule.select(
        *doc_columns, "rule_no", F.posexplode("matches").alias("match_no", "match")
    )
    end_sql = "sum(match.gap + match.length) OVER (PARTITION BY row_no, rule_no ORDER BY match_no)"

    def get_rule_field(field: str) -> Column:
        return F.get(F.lit([getattr(rule, field) for rule in rules]), "rule_no").alias(
            field
        )

    return (
        matches.withColumn("end", F.expr(end_sql))
        .filter(F.col("match.value_length") >= get_rule_field("min_length"))
        .select(
            *doc_columns,
            "rule_no",
            get_rule_field("kind"),
            get_rule_field("tentative"),
            "end",
            "match.*",
        )
        .withColumns(
            {
                "start": F.expr("end - length"),
                "value_start": F.expr("end - value_length"),
            }
        )
    )
