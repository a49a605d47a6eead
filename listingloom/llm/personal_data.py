"""Detect personal data (PII) by format, then bootstrap further matches from context patterns.

Validated email addresses, IP addresses, card numbers and international phone numbers are the seeds. The words
around each identifier are its context patterns, and patterns and identifiers form a bipartite graph. As in
Agichtein and Gravano, "Snowball" (2000), a pattern's confidence reflects how many of its identifiers are known to
be of one kind. That confidence propagates to its unlabeled identifiers, and from those to further patterns. For
example, "call me on _" finds local phone numbers that match no fixed format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from listingloom.llm.batches import map_text
from listingloom.llm.identifiers import KINDS, MENTIONS_TYPE, mentions_column
from listingloom.llm.spans import attach_spans, redact_spans
from listingloom.llm.tables import content_id
from listingloom.operators.keys import join_lookup
from listingloom.storage import materialize, repartition_if_small

DISCOVERED_PREFIX = "likely_"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence for a kind is the summed confidence of its distinct identifiers of that kind, divided by
    the number of all its distinct identifiers plus the smoothing term ``doubt``.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    doubt: float = 3.0


DEFAULT_BOOTSTRAP = BootstrapConfig()


def with_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = DEFAULT_BOOTSTRAP,
    name: str = "personal_data",
) -> DataFrame:
    """Add a column ``name`` with the spans of personal data in each row's ``text``.

    Seeds have the kinds email, ip, card and phone, and may overlap each other. Discovered identifiers use the same
    kinds prefixed with ``likely_``; every occurrence is tagged, and they never overlap a seed. Duplicate texts add no
    evidence, but all receive their spans. A null or empty text has no spans, and long texts are not truncated.
    Other columns are preserved and may be null; an existing column called ``name`` is replaced.
    """
    return attach_spans(docs, _find_personal_data(docs, config), name)


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = DEFAULT_BOOTSTRAP,
    mark: str = "[PERSONAL]",
) -> DataFrame:
    """Replace personal data with ``mark``, keeping all rows and columns. Null and PII-free texts are unchanged."""
    return redact_spans(docs, _find_personal_data(docs, config), mark)


def _find_personal_data(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``content_id`` and ``spans`` for each text that contains personal data."""
    texts = repartition_if_small(docs.select("text"))
    parsed = texts.select(
        content_id().alias("content_id"),
        map_text(mentions_column, MENTIONS_TYPE).alias("mentions"),
    )
    mentions = materialize(parsed.select("content_id", inline("mentions")))

    prefixed_kind = concat(lit(DISCOVERED_PREFIX), "kind").alias("kind")
    discovered = discover_identifiers(mentions, config).select(
        "instance", prefixed_kind
    )
    occurrences = mentions.drop("patterns")
    labeled = occurrences.filter(col("kind").isNotNull()).unionByName(
        join_lookup(
            occurrences.filter(col("kind").isNull()).drop("kind"),
            discovered,
            ["instance"],
            "inner",
        )
    )
    spans = sort_array(collect_set(struct("kind", "start", "end")))
    return labeled.groupBy("content_id").agg(spans.alias("spans"))


def discover_identifiers(
    mentions: DataFrame, config: BootstrapConfig = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Return ``instance``, ``kind`` and ``confidence`` for non-seed identifiers that occur in a trusted pattern.

    Each identifier inherits the kind and confidence of its highest-confidence pattern. Ties go to the kind that
    sorts last.
    """
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "instance", "kind")
        .groupBy("pattern", "instance")
        .agg(F.max("kind").alias("kind"))
    )
    seeds = edges.filter(col("kind").isNotNull()).withColumn("confidence", lit(1.0))
    unlabeled = edges.filter(col("kind").isNull()).drop("kind")

    discovered = seeds.drop("pattern").limit(0)
    count = 0
    for _ in range(config.iterations):
        patterns = _find_trusted_patterns(
            seeds.unionByName(join_lookup(unlabeled, discovered, ["instance"])), config
        )
        candidates = join_lookup(unlabeled, patterns, ["pattern"], "inner")
        best_matches = candidates.groupBy("instance").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        discovered = materialize(
            best_matches.select("instance", "best.kind", "best.confidence")
        )
        count, previous_count = discovered.count(), count
        if count == previous_count:
            break
    return discovered


def _find_trusted_patterns(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``pattern``, ``confidence`` and ``kind`` for patterns that meet the confidence threshold.

    Edges of unlabeled identifiers have a null kind and confidence.
    """
    kind_scores = [
        struct(
            (
                F.sum(when(col("kind") == kind, col("confidence")))
                / (F.count("*") + config.doubt)
            ).alias("confidence"),
            lit(kind).alias("kind"),
        )
        for kind in KINDS
    ]
    scored = (
        edges.groupBy("pattern")
        .agg(greatest(*kind_scores).alias("best"))
        .select("pattern", "best.*")
    )
    return scored.filter(col("confidence") >= config.min_confidence)
