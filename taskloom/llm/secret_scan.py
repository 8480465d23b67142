"""Incremental credential scanning of version histories, backed by a ledger of previous scans.

Each version is content-addressed as a *blob*, identified by the SHA-256 of its text. The ledger
records the rule versions applied to each blob and their findings, so a rule runs once per blob
across all paths, revisions and runs. It stores only offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.files import Folder
from taskloom.llm.corpus import text_or_empty
from taskloom.llm.spans import find_matches
from taskloom.operators.joins import join_lookup
from taskloom.scratch import materialize, resolve_output_dir
from taskloom.session import configure

# About 7 MB of blob ids.
MAX_BROADCAST_BLOBS = 100_000

_LEDGER_ENTRY_SCHEMA = """blob_id string, rule_versions array<string>,
    findings array<struct<rule_version: string, start: int, end: int>>"""


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects matches of `pattern` whose `group` has at least `min_length` characters.

    `clues` is an optional substring prefilter. Texts containing none of the substrings are skipped,
    so every match must contain at least one.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: Column) -> Column:
        """Return the rule's findings in `text`, using the ledger's `findings` schema."""

        def is_long_enough(match: Column) -> Column:
            secret = F.regexp_extract(match["value"], self.pattern, self.group)
            return F.length(secret) >= self.min_length

        def to_finding(match: Column) -> Column:
            bounds = (match[name].alias(name) for name in ("start", "end"))
            return F.struct(F.lit(self.version).alias("rule_version"), *bounds)

        findings = F.transform(
            F.filter(find_matches(text, self.pattern), is_long_enough), to_finding
        )
        if not self.clues:
            return findings
        return F.when(reduce(or_, map(text.contains, self.clues)), findings).otherwise(
            F.array()
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        clues=(":", "="),
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        clues=("-----BEGIN ",),
    ),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", clues=(".eyJ",)
    ),
    SecretRule(
        "github_token",
        r"\bgh[opsur]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{60,}",
        clues=("_",),
    ),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}", clues=("xox",)),
    SecretRule("google_key", r"\bAIza[\w-]{35}", clues=("AIza",)),
    SecretRule(
        "url_password",
        r"\b[a-z][a-z0-9+]{1,19}://[^\s:/@]++:[^\s/@]{3,}+@",
        clues=("://",),
    ),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


class ScanLedger:
    """An append-only Parquet table with one entry per blob scan.

    Entries are self-contained and duplicates are harmless, so an interrupted run is safe to retry.
    If no directory is given, the ledger starts empty.
    """

    def __init__(self, spark: SparkSession, ledger_dir: str | None = None):
        self._spark = configure(spark)
        self._folder = Folder(spark, resolve_output_dir(spark, ledger_dir))
        self._path = f"{self._folder.path}/scans"

    def entries(self) -> DataFrame:
        """Return one row per scan: `blob_id`, the `rule_versions` applied, and their `findings`."""
        if self._folder.has("scans"):
            return self._spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(self._path)
        return self._spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet().limit(0)

    def unseen(self, blob_ids: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs that still need scanning, with their pending `rule_versions`."""
        applied_versions = F.flatten(F.collect_set("rule_versions")).alias("met")
        scanned_df = self.entries().groupBy("blob_id").agg(applied_versions)
        pending = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("met", F.array())
        )
        blobs = blob_ids.distinct().join(scanned_df, "blob_id", "left")
        return blobs.select("blob_id", pending.alias("rule_versions")).where(
            "size(rule_versions) > 0"
        )

    def scan(
        self, blobs: DataFrame, pending_df: DataFrame, rules: Sequence[SecretRule]
    ) -> None:
        """Deduplicate blobs, apply their pending rules, and append the results to the ledger."""
        n_pending = pending_df.count()
        if n_pending == 0:
            return
        if n_pending <= MAX_BROADCAST_BLOBS:
            # Typical after the first run: a broadcast semi join avoids shuffling scanned texts.
            blobs = blobs.join(
                F.broadcast(pending_df.select("blob_id")), "blob_id", "left_semi"
            )
        rule_findings = [
            F.when(
                F.array_contains("rule_versions", rule.version),
                rule.find(F.col("text")),
            )
            for rule in rules
        ]
        findings = F.concat(
            *(F.coalesce(spans, F.array()) for spans in rule_findings)
        ).alias("findings")
        to_scan_df = blobs.dropDuplicates(["blob_id"]).join(pending_df, "blob_id")
        to_scan_df.select("blob_id", "rule_versions", findings).write.mode(
            "append"
        ).parquet(self._path)

    def findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the `secrets` found by these rule versions per blob, omitting blobs with none."""
        kinds = F.lit([rule.kind for rule in rules])
        rank = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule_version")
        )
        findings_df = self.entries().select("blob_id", F.inline("findings"))
        current_df = findings_df.withColumn("rank", rank.cast("int")).where(
            F.col("rank") > 0
        )

        def to_secret(span: Column) -> Column:
            bounds = (span[name].alias(name) for name in ("start", "end"))
            return F.struct(F.element_at(kinds, span["rank"]).alias("kind"), *bounds)

        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))
        return current_df.groupBy("blob_id").agg(
            F.transform(sorted_spans, to_secret).alias("secrets")
        )


def scan_history(
    versions: DataFrame,
    ledger: ScanLedger,
    location_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Find secrets in every version of every file, skipping scans already in the ledger.

    `versions` must have `text` and the `location_cols`, such as repository, path and revision. The
    result has the location columns, `blob_id`, and `secrets`: spans with their `kind`, sorted by
    start offset and then by rule order. Use `spans.mask_spans` to redact them.

    Returns one row per input row, including duplicates and rows with null locations. Empty input
    gives empty output. Null text is treated as empty, and texts are never truncated. Other columns
    are ignored.
    """
    blob_id = F.sha2(text_or_empty(), 256).alias("blob_id")
    locations_df = materialize(versions.select(*location_cols, blob_id))
    pending_df = materialize(ledger.unseen(locations_df.select("blob_id"), rules))
    ledger.scan(
        versions.select(blob_id, text_or_empty().alias("text")), pending_df, rules
    )
    findings_df = join_lookup(locations_df, ledger.findings(rules), ["blob_id"])
    return findings_df.withColumn("secrets", F.coalesce("secrets", F.array()))
