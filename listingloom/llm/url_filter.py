"""Allow or block URLs by rule, and classify unmatched URLs with a model trained on the matched ones.

Two character n-gram language models are trained, one on allowed URLs and one on blocked URLs. Each interpolates
all context lengths up to ``order`` with Witten-Bell smoothing, so well-observed contexts get more weight. A URL's
score is its log-likelihood ratio per character. Platt scaling, fitted on URLs held out from the n-gram counts,
converts the score to a probability. The models are stored as tables and applied with joins.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from listingloom.llm.boosted_trees import logistic
from listingloom.operators.keys import broadcast_if_small, join_lookup
from listingloom.storage import materialize, repartition_if_small

VERDICTS = ("allow", "block")

_START, _END = "\x02", "\x03"
# Uniform base probability of a character, before any counts are applied.
_UNSEEN_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
# Calibration clips scores to +/- this bound and bins them by 0.01, so the histogram has at most 4,001 rows.
_SCORE_BOUND, _SCORE_DECIMALS = 20.0, 2
_NEWTON_STEPS = 50


class UrlRule(NamedTuple):
    """A rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = 4, block_above: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``p_block`` for each page.

    The longest matching rule applies, with ties broken by rule order. Unmatched URLs are blocked if ``p_block``
    exceeds ``block_above``; ``p_block`` is 0.5 unless the rules label examples of both verdicts. A null URL is treated
    as empty, and a URL without ``://`` has an empty host and path. Each distinct URL is counted and scored once,
    regardless of length. Duplicate rows and null ids are preserved, and extra columns are ignored.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(f"A rule must allow or block, not {invalid_verdicts.pop()}.")
    pages = pages.select("page_id", coalesce("url", lit("")).alias("url"))
    distinct_urls = _with_matching_rule(pages.select("url").distinct(), rules)
    urls = materialize(
        distinct_urls.select(
            monotonically_increasing_id().alias("url_no"), "url", "verdict"
        )
    )

    in_calibration_fold = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    is_labelled = col("verdict").isNotNull()
    ngram_counts = materialize(
        count_ngrams(urls.filter(is_labelled & ~in_calibration_fold), order)
    )
    scored = materialize(
        urls.join(compute_log_ratios(urls, ngram_counts, order), "url_no")
    )
    slope, intercept = calibrate(scored.filter(is_labelled & in_calibration_fold))

    p_block = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    verdict = coalesce(
        "verdict", when(p_block > block_above, "block").otherwise("allow")
    )
    return _with_matching_rule(
        join_lookup(pages, scored.select("url", "log_ratio"), ["url"]), rules
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        p_block.alias("p_block"),
    )


def count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Count the occurrences of each ``gram`` of 1 to ``order + 1`` characters, per ``verdict``."""
    by_window = _explode_windows(urls.select("verdict", "url"), order).groupBy("window")
    window_counts = by_window.agg(
        *[count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS]
    )
    return (
        _explode_ngrams(window_counts, order)
        .groupBy("gram")
        .agg(*[F.sum(verdict).alias(verdict) for verdict in VERDICTS])
    )


def compute_log_ratios(
    urls: DataFrame, ngram_counts: DataFrame, order: int
) -> DataFrame:
    """Compute the block-to-allow ``log_ratio`` per ``url_no``, averaged over the URL's characters and end marker."""
    windows = _explode_windows(urls.select("url_no", "url"), order)
    ratios = materialize(
        _compute_window_log_ratios(
            windows.select("window").distinct(), ngram_counts, order
        )
    )
    scored_windows = join_lookup(
        windows, broadcast_if_small(ratios, 16 + 4 * (order + 1)), ["window"]
    )
    return scored_windows.groupBy("url_no").agg(avg("log_ratio").alias("log_ratio"))


def calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a histogram; return the slope and intercept that map ``log_ratio`` to block log-odds."""
    clipped_score = greatest(lit(-_SCORE_BOUND), least("log_ratio", lit(_SCORE_BOUND)))
    bins = scored.groupBy(F.round(clipped_score, _SCORE_DECIMALS).alias("score"))
    histogram = (
        bins.agg(*[count_if(col("verdict") == verdict) for verdict in VERDICTS])
        .toArrow()
        .sort_by("score")
    )
    scores, allowed, blocked = (column.to_numpy() for column in histogram.columns)
    if not (allowed.sum() and blocked.sum()):
        return 0.0, 0.0

    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    counts = allowed + blocked
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = logistic(inputs @ coefficients)
        hessian = (
            inputs.T * counts * predicted * (1 - predicted)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (targets - counts * predicted)
        )
    return float(coefficients[0]), float(coefficients[1])


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (both null if none matches)."""
    host, path = (
        regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_urls = urls.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(is_match, lit([rule.name, rule.verdict]))

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    best_match = coalesce(
        *map(match_rule, longest_first), lit(None).cast("array<string>")
    )
    return parsed_urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _explode_windows(urls: DataFrame, order: int) -> DataFrame:
    """Explode ``url`` into one ``window`` per character and end marker, including the ``order`` preceding characters."""
    characters = split(concat(lit(_START * order), "url", lit(_END)), "")
    return (
        repartition_if_small(urls)
        .withColumn("characters", characters)
        .withColumn("place", explode(sequence(lit(1), size("characters") - order)))
        .withColumn(
            "window", array_join(F.slice("characters", col("place"), order + 1), "")
        )
        .drop("url", "characters", "place")
    )


def _explode_ngrams(windows: DataFrame, order: int) -> DataFrame:
    suffixes = [substring("window", -length, length) for length in range(1, order + 2)]
    return windows.withColumn("gram", explode(array(*suffixes)))


def _compute_window_log_ratios(
    windows: DataFrame, ngram_counts: DataFrame, order: int
) -> DataFrame:
    """Compute the ``log_ratio`` of the two models' probabilities for the last character of each distinct ``window``."""
    context = substring("gram", 1, F.length("gram") - 1)
    context_stats = ngram_counts.groupBy(context.alias("context")).agg(
        *[F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS],
        *[count_if(col(verdict) > 0).alias(f"{verdict}_kinds") for verdict in VERDICTS],
    )
    window_ngrams = join_lookup(
        _explode_ngrams(windows, order), ngram_counts, ["gram"]
    ).withColumn("context", context)
    ngram_stats = join_lookup(window_ngrams, context_stats, ["context"]).fillna(0)
    stats_struct = struct(F.length("gram"), *VERDICTS, *context_stats.columns[1:])
    window_stats = ngram_stats.groupBy("window").agg(
        sort_array(collect_list(stats_struct)).alias("steps")
    )

    def compute_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, counts: Column) -> Column:
            total = counts[f"{verdict}_total"]
            n_distinct = counts[f"{verdict}_kinds"]
            return when(
                total > 0,
                (counts[verdict] + n_distinct * lower_order_prob)
                / (total + n_distinct),
            ).otherwise(lower_order_prob)

        return aggregate("steps", lit(_UNSEEN_PROBABILITY), interpolate)

    return window_stats.select(
        "window",
        log(compute_probability("block") / compute_probability("allow")).alias(
            "log_ratio"
        ),
    )
