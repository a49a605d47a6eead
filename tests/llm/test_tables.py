"""Test that broadcast, prefiltered (sieve) and shuffle joins of findings to documents return the same rows."""

import pytest
from pyspark.sql.functions import array, lit, struct, xxhash64

from listingloom.llm import tables
from listingloom.llm.spans import SPANS_TYPE, redact_spans
from listingloom.llm.tables import (
    content_id,
    having_key,
    prepare_join_sides,
    lacking_key,
)
from listingloom.operators import keys
from listingloom.storage import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

LISTED_TEXTS = ("", generate_text(6, 50), generate_text(8, 50), "in no document")


@pytest.fixture(params=["broadcast", "sieve", "leaky sieve", "shuffle"])
def join_method(request, monkeypatch, configure, odd_docs):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if request.param != "broadcast":
        monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", -1)
    if request.param == "leaky sieve":
        match_all_filter = tables.build_sieve(odd_docs, xxhash64(content_id()))
        monkeypatch.setattr(
            tables, "build_sieve", lambda df, key_hash: match_all_filter
        )
    if request.param == "shuffle":
        monkeypatch.setattr(tables, "fits_sieve", lambda row_count: False)


@pytest.fixture(scope="module")
def listed(spark):
    return materialize(
        documents(spark, enumerate(LISTED_TEXTS)).select(
            content_id().alias("content_id")
        )
    )


@pytest.mark.usefixtures("join_method")
def test_semi_and_anti_joins_return_complementary_rows(odd_docs, listed):
    for join_fn, should_match in [(having_key, True), (lacking_key, False)]:
        result_df = join_fn(odd_docs, content_id(), listed, 40)
        rows = collect_sorted_tuples(result_df)
        assert [row[:2] for row in rows] == sort_rows(
            row
            for row in EDGE_CASE_ROWS
            if ((row[1] or "") in LISTED_TEXTS) == should_match
        )
        assert_columns_preserved(result_df, rows)


@pytest.mark.usefixtures("join_method")
def test_redaction_preserves_all_rows(odd_docs, listed):
    findings_df = listed.withColumn(
        "spans", array(struct(lit("any"), lit(2), lit(9))).cast(SPANS_TYPE)
    )
    redacted_df = redact_spans(
        odd_docs, findings_df.filter("content_id != unhex(sha2('', 256))"), "#"
    )
    rows = collect_sorted_tuples(redacted_df)
    assert [row[:2] for row in rows] == sort_rows(
        (doc_id, f"{text[:2]}#{text[9:]}" if text and text in LISTED_TEXTS else text)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert_columns_preserved(redacted_df, rows)


def test_only_candidate_matches_are_shuffled_above_broadcast_threshold(
    odd_docs, listed, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", -1)
    join_sides = prepare_join_sides(odd_docs, content_id(), listed, 40)
    assert (join_sides.candidates.count(), join_sides.others.count()) == (
        6,
        len(EDGE_CASE_ROWS) - 6,
    )
    assert lacking_key(
        odd_docs, content_id(), listed.filter(lit(False)), 40
    ).count() == len(EDGE_CASE_ROWS)
