"""Find credentials in every version of every file, scanning each distinct blob once per rule.

The text of a file version is a blob addressed by its SHA-256, and a rule's version is a digest of its definition.
A ledger records which blobs were scanned with which rule versions, along with the findings. Scans are incremental:
only (blob, rule) pairs missing from the ledger are processed, so new history scans only new blobs and a rule change
reruns only that rule. The ledger stores offsets, never the secrets. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from listingloom.functions.binding import bind
from listingloom.llm.spans import attach_spans, redact_spans
from listingloom.llm.tables import content_id, text_or_empty
from listingloom.operators.keys import fits_broadcast
from listingloom.operators.sieve import build_sieve, fits_sieve, filter_by_bitmap
from listingloom.storage import Folder, materialize, output_folder, staged

_ID_BYTES = 40
_LEDGER_SCHEMA = "content_id binary, rules array<string>, findings array<struct<rule:string,kind:string,start:int,end:int>>"


class SecretRule(NamedTuple):
    """A Java regex rule that reports matches whose ``group`` has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. The pattern must not match the empty string. If ``group`` is set, the
    pattern must not use lookarounds that reach outside the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("bearer", r"Bearer [\w.~+/=-]{20,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
    SecretRule(
        "vendor_token", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]{20,}"
    ),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


class SecretLedger:
    """Tracks scanned blobs in ``folder``, scoped to the given rules. Each update atomically appends one batch."""

    def __init__(
        self, folder: Folder, rules: Sequence[SecretRule] = DEFAULT_RULES
    ) -> None:
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self._folder = folder
        self._rules = {rule.version: rule for rule in rules}

    def update(self, file_versions: DataFrame) -> None:
        """Scan each blob in ``file_versions`` with the rules that have not been applied to it yet."""
        blobs = file_versions.select(
            content_id().alias("content_id"), text_or_empty().alias("text")
        )
        entries = self._scan(self._unseen(blobs))
        with staged(self._folder / f"batch-{uuid.uuid4().hex}") as staging_dir:
            entries.write.parquet(staging_dir.path)

    def entries(self) -> DataFrame:
        """Return one row per blob and update: ``content_id``, ``rules`` (the versions applied) and ``findings``."""
        batch_paths = [(self._folder / name).path for name in self._batches()]
        return self._folder.spark.read.schema(_LEDGER_SCHEMA).parquet(*batch_paths)

    def findings(self) -> DataFrame:
        """Return ``content_id`` and ``spans`` for each blob with findings from the current rules."""
        findings = (
            self.entries()
            .select("content_id", inline("findings"))
            .filter(col("rule").isin(*self._rules))
        )
        spans = sort_array(collect_set(struct("kind", "start", "end")))
        return findings.groupBy("content_id").agg(spans.alias("spans"))

    def _batches(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith("batch-")]

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return the distinct blobs to scan, with their pending ``rules``. Tasks deduplicate map-side first."""
        all_rules = lit(list(self._rules))
        if not self._batches():
            return blobs.dropDuplicates(["content_id"]).withColumn("rules", all_rules)
        applied = (
            self.entries()
            .groupBy("content_id")
            .agg(flatten(collect_list("rules")).alias("applied"))
        )
        status = (
            blobs.select("content_id").distinct().join(applied, "content_id", "left")
        )
        missing = status.select(
            "content_id",
            coalesce(array_except(all_rules, "applied"), all_rules).alias("rules"),
        )
        pending = materialize(missing.filter(size("rules") > 0))
        # Both branches filter out already scanned texts as they are read, to avoid shuffling them.
        if fits_broadcast(n_pending := pending.count(), _ID_BYTES * n_pending):
            blobs = blobs.join(
                broadcast(pending.select("content_id")), "content_id", "left_semi"
            )
        elif fits_sieve(n_pending):
            blobs = filter_by_bitmap(
                blobs,
                xxhash64("content_id"),
                build_sieve(pending, xxhash64("content_id")),
            )
        return blobs.dropDuplicates(["content_id"]).join(pending, "content_id")

    def _scan(self, blobs: DataFrame) -> DataFrame:
        """Apply each blob's pending rules and return its ledger entry.

        Spark's regex extraction returns no offsets, so end offsets are a running sum of gap and match lengths.
        """
        per_rule = [
            when(array_contains("rules", version), _matches(rule))
            for version, rule in self._rules.items()
        ]
        matches = posexplode_outer(flatten(array_compact(array(*per_rule)))).alias(
            "number", "match"
        )
        window = (
            Window.partitionBy("content_id", "rule")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        finding = struct(
            "rule", "kind", (col("end") - col("length")).alias("start"), "end"
        )
        return (
            blobs.select("content_id", "rules", matches)
            .select("content_id", "rules", "number", "match.*")
            .withColumn(
                "end", F.sum(col("gap") + col("length")).over(window).cast("int")
            )
            .groupBy("content_id")
            .agg(
                first("rules").alias("rules"),
                collect_list(when(col("passes"), finding)).alias("findings"),
            )
        )


def with_secrets(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    name: str = "secrets",
) -> DataFrame:
    """Update the ledger, then add a column ``name`` with the spans of secrets in each row's ``text``.

    Other columns, such as path and revision, are arbitrary and may be null; one called ``name`` is replaced.
    Duplicate rows all receive their spans, a null or empty text has none, and long texts are not truncated.
    If ``ledger_dir`` is omitted, a new ledger is created in scratch space.
    """
    return attach_spans(
        file_versions, _refresh_findings(file_versions, ledger_dir, rules), name
    )


def redact_secrets(
    file_versions: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``mark``, keeping all rows and columns. Null and secret-free texts are unchanged."""
    return redact_spans(
        file_versions, _refresh_findings(file_versions, ledger_dir, rules), mark
    )


def _refresh_findings(
    file_versions: DataFrame, ledger_dir: str | None, rules: Sequence[SecretRule]
) -> DataFrame:
    ledger = SecretLedger(output_folder(file_versions.sparkSession, ledger_dir), rules)
    ledger.update(file_versions)
    return ledger.findings()


def _matches(rule: SecretRule) -> Column:
    """Return all matches of the rule in ``text``, or null if there are none.

    Each match records the size of the preceding ``gap``, its own ``length`` and whether it ``passes`` the length check.
    """
    pattern = lit(rule.pattern)

    def build_match_struct(gap: Column, match: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        return struct(
            lit(rule.version).alias("rule"),
            lit(rule.kind).alias("kind"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            (length(value) >= rule.min_length).alias("passes"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(matches))
        return when(size(matches) > 0, zip_with(gaps, matches, build_match_struct))

    return bind(regexp_extract_all("text", pattern, 0), build_match_array)
