import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from listingloom.llm.jobs import URL_RULES
from listingloom.llm.url_filter import (
    UrlRule,
    calibrate,
    count_ngrams,
    classify_urls,
    compute_log_ratios,
)
from tests.llm.support import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)


def _pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id bigint, url string")


def _reference_log_likelihood(examples, url, order):
    def get_ngrams_by_position(text):
        padded = "\x02" * order + text + "\x03"
        return [
            [(padded[end - k : end], padded[end]) for k in range(order + 1)]
            for end in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram
        for example in examples
        for ngrams in get_ngrams_by_position(example)
        for ngram in ngrams
    ):
        counts_by_context[context][character] += 1
    log_likelihood = 0
    for ngrams in get_ngrams_by_position(url):
        probability = 1 / 256
        for context, character in ngrams:
            if counts := counts_by_context[context]:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_log_ratios_match_smoothed_reference_model(spark):
    allowed_urls = ["a.example/news/1", "a.example/news/22", "é😀.example/"]
    blocked_urls = ["bets.example/win", "bets.example/1"]
    labelled_urls = [(url, "allow") for url in allowed_urls] + [
        (url, "block") for url in blocked_urls
    ]
    rows = list(
        enumerate(
            [*labelled_urls, ("bets.example/news", None), ("", None), ("😀???", None)]
        )
    )
    urls_df = spark.createDataFrame(
        [(n, *row) for n, row in rows], "url_no bigint, url string, verdict string"
    )
    assert dict(
        collect_sorted_tuples(compute_log_ratios(urls_df, count_ngrams(urls_df, 3), 3))
    ) == pytest.approx(
        {
            n: _reference_log_likelihood(blocked_urls, url, 3)
            - _reference_log_likelihood(allowed_urls, url, 3)
            for n, (url, _) in rows
        }
    )


def test_calibration_recovers_logistic_coefficients(spark):
    rng = np.random.default_rng(0)
    scores = rng.normal(size=8000)
    blocked_mask = rng.random(8000) < 1 / (1 + np.exp(-(2 * scores - 1)))
    rows = [
        (float(score), "block" if is_blocked else "allow")
        for score, is_blocked in zip(scores, blocked_mask)
    ]
    coefficients = calibrate(
        spark.createDataFrame(rows, "log_ratio double, verdict string")
    )
    assert coefficients == pytest.approx((2, -1), abs=0.15)


def test_urls_without_matching_rule_are_classified_by_ngram_model(spark):
    def build_url(host, topic, index):
        return f"https://{host}/{topic}/{generate_text(index, 1)}-{index}"

    topics = {"allow": "library/reading-room", "block": "free-casino/bonus-spins"}
    rules = [UrlRule("allow", "a.example", "/"), UrlRule("block", "b.example", "/")]
    matched_rows = [
        (None, build_url(rule.host, topics[rule.verdict], n))
        for rule in rules
        for n in range(60)
    ]
    unmatched_cases = [
        (verdict, build_url("c.example", topic, n))
        for verdict, topic in topics.items()
        for n in range(100, 130)
    ]
    pages_df = _pages(
        spark,
        [*matched_rows, *((n, case[1]) for n, case in enumerate(unmatched_cases))],
    )
    classified_df = (
        classify_urls(pages_df, rules)
        .filter("rule IS NULL")
        .select("page_id", "verdict")
    )
    assert collect_sorted_tuples(classified_df) == sort_rows(
        (n, case[0]) for n, case in enumerate(unmatched_cases)
    )


def test_applies_longest_matching_rule_and_preserves_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.NET/en/1?x=/#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "x://net/": ("net", "/", "net/"),
        "https://example.net?/en/": ("example.net", "", None),
        "https://example.net:80/en/": ("example.net:80", "/en/", None),
        "https://É.org/fr/a://b\n#c": ("É.org", "/fr/a://b\n", "org/fr/"),
        "https://example.com/de/"
        + "x" * 20_000: ("example.com", "/de/" + "x" * 20_000, "example.com/de/"),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [*enumerate(cases), (3, "x://net/"), (None, None)]
    classified_rows = collect_sorted_tuples(
        classify_urls(with_clashing_columns(_pages(spark, rows)), URL_RULES)
    )
    assert [row[:4] for row in classified_rows] == sort_rows(
        (page_id, *cases[url]) for page_id, url in rows
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    for *_, rule, verdict, log_ratio, p_block in classified_rows:
        assert math.isfinite(log_ratio) and verdict == verdict_by_rule.get(
            rule, "block" if p_block > 0.5 else "allow"
        )


def test_defaults_to_allow_without_training_examples_for_both_classes(spark):
    pages_df = _pages(spark, [(n, f"https://a.example/{n}") for n in range(20)])
    assert set(
        collect_sorted_tuples(classify_urls(pages_df, []).select("verdict", "p_block"))
    ) == {("allow", 0.5)}
    assert collect_sorted_tuples(classify_urls(_pages(spark, []), URL_RULES)) == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, [UrlRule("maybe", "a", "/")])
