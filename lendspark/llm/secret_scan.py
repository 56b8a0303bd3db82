"""Incremental secret scanning over all versions of all texts, using only built-in Spark functions.

Texts are content-addressed by SHA-256, so duplicates and unchanged versions share one *blob*. A ledger records the
rule versions each blob has been scanned with and where they matched. Each run scans only the (blob, rule) pairs
missing from the ledger, then joins all findings back to every path. The ledger stores offsets, never secret values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.sql import array, literal, named_columns
from lendspark.llm.corpus import TEXT, join_results, join_distinct_texts
from lendspark.operators.joins import prefilter_by_keys
from lendspark.runtime import materialize_columnar, spread, create_temp_folder
from lendspark.sources.files import (
    create_append_writer,
    join_path,
    exists,
    read_or_empty,
)

_BLOB_HASH = f"unhex(sha2({TEXT}, 256))"
_SCANS = "scans"
_LEDGER_SCHEMA = "blob binary, rules array<string>, matches array<struct<rule string, start bigint, end bigint>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    Matches whose capture `group` is shorter than `min_length` are discarded. A finding spans the whole match.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. Any change to the rule changes it, triggering a rescan of all blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats for private keys, JSON web tokens, passwords in URLs, and bearer and service tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{4,}+@"),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}+=*"),
    Rule("service_token", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}+"),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame, ledger_dir: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Scan the `text` column and add or replace `findings`. Other columns, such as path and version, are preserved.

    Findings are (kind, start, end), with 0-based code point offsets and an exclusive end, sorted by start and then by
    rule order. Null and empty texts have no findings. Duplicate rows each get the same findings. Without `ledger_dir`,
    the ledger starts empty and is kept only for the lifetime of the application.
    """
    input_df = docs.drop("findings")
    return _with_findings(input_df, ledger_dir, rules).select("doc.*", "findings")


def redact_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each group of overlapping findings in `text` with `mask`, keeping all rows and columns of `docs`.

    Texts without findings, including null texts, are unchanged.
    """
    # With starts and ends sorted independently, unmasked gaps occur exactly where an end precedes the next start.
    ends_expr = "array_prepend(sort_array(findings.end), 0L)"
    starts_expr = "array_append(sort_array(findings.start), bigint(length(doc.text)))"
    gaps_expr = f"filter(zip_with({ends_expr}, {starts_expr}, (a, b) -> struct(a, b)), gap -> gap.a <= gap.b)"
    # Fixed-width UTF-32 makes each substring a direct copy, whereas UTF-8 would need a scan from the start.
    utf32_expr = "encode(make_valid_utf8(doc.text), 'UTF-32')"
    gap_text_expr = "decode(concat(X'0000FEFF', substring(wide, int(4 * gap.a + 1), int(4 * (gap.b - gap.a)))), 'UTF-32')"
    redacted_expr = f"transform(array({utf32_expr}), wide -> array_join(transform({gaps_expr}, gap -> {gap_text_expr}), {literal(mask)}))[0]"
    text_col = F.expr(f"IF(size(findings) = 0, doc.text, {redacted_expr})")
    scanned_df = _with_findings(docs, ledger_dir, rules)
    return scanned_df.select(
        F.col("doc").withField("text", text_col).alias("doc")
    ).select("doc.*")


def update_ledger(
    docs: DataFrame, ledger_dir: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Scan new (blob, rule) pairs, append the results, and return the full ledger.

    A blob's scanned `rules` and their `matches` are stored in the same row, so an interrupted run never records a
    partial scan. The next run redoes any lost scans.
    """
    _scan_unseen(docs, ledger_dir, rules)
    return read_or_empty(
        docs.sparkSession, join_path(ledger_dir, _SCANS), _LEDGER_SCHEMA
    )


def _scan_unseen(docs: DataFrame, ledger_dir: str, rules: Sequence[Rule]) -> DataFrame:
    """Update the ledger and return it prefiltered by the input blobs, to reduce the shuffle on small runs."""
    spark = docs.sparkSession
    scans_dir = join_path(ledger_dir, _SCANS)
    texts = spread(docs.select("text"))
    blobs = texts.select(*named_columns(blob=_BLOB_HASH)).distinct()
    if ledger_exists := exists(spark, scans_dir):
        blobs = materialize_columnar(blobs)

    def read_ledger() -> DataFrame:
        ledger_df = read_or_empty(spark, scans_dir, _LEDGER_SCHEMA)
        return (
            prefilter_by_keys(ledger_df, blobs, ["blob"])
            if ledger_exists
            else ledger_df
        )

    scanned_rules_df = (
        read_ledger()
        .groupBy("blob")
        .agg(*named_columns(done="flatten(collect_list(rules))"))
    )
    pending_rule_cols = named_columns(
        rules=f"array_except({_versions(rules)}, nvl(done, array()))"
    )
    pending_df = materialize_columnar(
        blobs.join(scanned_rules_df, "blob", "left")
        .select("blob", *pending_rule_cols)
        .filter("size(rules) > 0")
    )
    if not pending_df.isEmpty():
        create_append_writer(
            _scan_blobs(
                join_distinct_texts(texts, pending_df, "blob", _BLOB_HASH), rules
            )
        ).parquet(scans_dir)
    return read_ledger()


def _versions(rules: Sequence[Rule]) -> str:
    return f"cast({literal([rule.version for rule in rules])} AS array<string>)"


def _with_findings(
    docs: DataFrame, ledger_dir: str | None, rules: Sequence[Rule]
) -> DataFrame:
    ledger_df = _scan_unseen(
        docs, ledger_dir or create_temp_folder(docs.sparkSession), rules
    )
    matches_df = ledger_df.selectExpr("blob", "inline(matches)")
    active_matches_df = matches_df.select(
        "*", *named_columns(number=f"int(array_position({_versions(rules)}, rule))")
    ).filter("number > 0")
    kind_expr = f"string(get({literal([rule.kind for rule in rules])}, m.number - 1))"
    sorted_matches_expr = "sort_array(collect_set(struct(start, number, end)))"
    findings_expr = f"transform({sorted_matches_expr}, m -> struct({kind_expr} AS kind, m.start AS start, m.end AS end))"
    blob_findings_df = materialize_columnar(
        active_matches_df.groupBy("blob").agg(*named_columns(findings=findings_expr))
    )
    return join_results(docs, blob_findings_df, {"blob": _BLOB_HASH}).select(
        "doc", *named_columns(findings="nvl(findings, array())")
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan (blob, text, rules) rows and return ledger rows. End offsets are a running sum of gap and match lengths."""
    rule_matches_expr = array(
        f"IF(array_contains(rules, {literal(rule.version)}), {_matches_expr(rule)}, array())"
        for rule in rules
    )
    matches_df = blobs.selectExpr(
        "blob", "rules", f"inline_outer(flatten({rule_matches_expr}))"
    )
    match_offsets_df = matches_df.select(
        "*",
        *named_columns(
            end="sum(gap + length) OVER (PARTITION BY blob, rule ORDER BY number)"
        ),
    )
    valid_matches_expr = (
        "collect_list(struct(rule, end - length AS start, end)) FILTER (WHERE passes)"
    )
    return match_offsets_df.groupBy("blob", "rules").agg(
        *named_columns(matches=valid_matches_expr)
    )


def _matches_expr(rule: Rule) -> str:
    """Return SQL for each match in `text`: its index, length, preceding gap length and `min_length` check result."""
    pattern = literal(rule.pattern)
    full_matches_expr, groups_expr = (
        f"regexp_extract_all(text, {pattern}, {group})" for group in (0, rule.group)
    )
    zipped_expr = (
        f"arrays_zip(split(text, {pattern}), {full_matches_expr}, {groups_expr})"
    )
    typed_matches_expr = f"filter(cast({zipped_expr} AS array<struct<gap string, whole string, part string>>), m -> m.whole IS NOT NULL)"
    match_struct_expr = f"""struct({literal(rule.version)} AS rule, i AS number, length(m.gap) AS gap, length(m.whole) AS length,
        length(m.part) >= {rule.min_length} AS passes)"""
    return f"IF(regexp_like(text, {pattern}), transform({typed_matches_expr}, (m, i) -> {match_struct_expr}), array())"
