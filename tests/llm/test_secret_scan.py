"""All credentials in this file are fake test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size

from listingloom.llm.jobs import secret_findings
from listingloom.llm.secret_scan import (
    BASE_RULES,
    SecretLedger,
    SecretRule,
    redact_secrets,
    with_secrets,
)
from listingloom.operators import keys
from listingloom.storage import Folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    reference_secrets,
    span_tuples,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support.tables import get_physical_plan

HEX_DIGITS = "0123456789abcdef"
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE" * 2


def _collect_secret_spans(scanned_df):
    return sort_rows(
        (doc_id, span_tuples(spans))
        for doc_id, spans in collect_sorted_tuples(
            scanned_df.select("doc_id", "secrets")
        )
    )


def test_spans_match_reference_without_python_udfs(spark, written_plans):
    rng = random.Random(0)
    fragments = [
        *"token PassWord api_key apikey secret toKen ſecret AKIA abc 😀 é".split(),
        *" =:\"'\n",
        HEX_DIGITS,
        AWS_ACCESS_KEY,
    ]
    texts = [
        "".join(rng.choices([*fragments, "=", " = "], k=rng.randint(0, 14)))
        for _ in range(1500)
    ]
    chained_assignment = f"token=secret = {HEX_DIGITS}"
    rows = [
        *enumerate(
            [
                *texts,
                chained_assignment,
                HEX_DIGITS[1:],
                AWS_ACCESS_KEY[:-1],
                f"😀{HEX_DIGITS} " * 5000,
            ],
            start=100,
        ),
        *EDGE_CASE_ROWS,
    ]
    scanned_df = with_secrets(
        with_clashing_columns(documents(spark, rows)), rules=BASE_RULES
    )
    assert _collect_secret_spans(scanned_df) == sort_rows(
        (doc_id, sorted(reference_secrets(text))) for doc_id, text in rows
    )
    assert {kind for text in texts for kind, _, _ in reference_secrets(text)} == {
        "assign",
        "access",
        "hex",
    }
    plans = "".join([*written_plans, get_physical_plan(scanned_df)])
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("max_broadcast", [keys.MAX_BROADCAST_BYTES, -1])
def test_only_unseen_blobs_and_rule_versions_are_scanned(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", max_broadcast)
    folder = Folder(spark, tmp_path)

    def scan(history, rules):
        versions_df = spark.createDataFrame(
            history, "path string, revision int, text string"
        )
        findings_df = with_secrets(versions_df, folder.path, rules).select(
            "path", "revision", explode("secrets.kind")
        )
        return (
            collect_sorted_tuples(findings_df),
            SecretLedger(folder).entries().agg(F.sum(size("rules"))).head()[0],
        )

    history = [
        ("a.py", 1, AWS_ACCESS_KEY),
        ("a.py", 2, "removed"),
        ("copy.py", 2, AWS_ACCESS_KEY),
    ]
    leaks = [("a.py", 1, "access"), ("copy.py", 2, "access")]
    assert scan(history, BASE_RULES) == (leaks, 2 * 3)

    history += [("moved.py", 3, AWS_ACCESS_KEY), ("new.py", 3, HEX_DIGITS)]
    leaks.append(("moved.py", 3, "access"))
    assert scan(history, BASE_RULES) == ([*leaks, ("new.py", 3, "hex")], 3 * 3)

    stricter_rules = [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{32,}")]
    assert scan(history, stricter_rules) == (leaks, 3 * 3 + 3)
    assert scan(history, BASE_RULES) == ([*leaks, ("new.py", 3, "hex")], 3 * 3 + 3)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{HEX_DIGITS}" é {AWS_ACCESS_KEY}': '😀 #" é #',
        f"{HEX_DIGITS}{AWS_ACCESS_KEY}": "#",
        "a\n-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----\nb": "a\n#\nb",
        "db://user:madeup@host.example/x": "db#host.example/x",
        "Bearer " + "madeUp" * 4 + ", ghp_" + "madeUp" * 6: "#, #",
        "(eyJmadeUpHead.madeUpBody.madeUpSign)": "(#)",
        "token = short, https://host.example:80/a@b": "token = short, https://host.example:80/a@b",
    }
    redacted_df = redact_secrets(
        with_clashing_columns(documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS])),
        mark="#",
    )
    rows = collect_sorted_tuples(redacted_df)
    assert [row[:2] for row in rows] == sort_rows(
        [*enumerate(cases.values()), *EDGE_CASE_ROWS]
    )
    assert_columns_preserved(redacted_df, rows)


def test_empty_input_returns_no_rows(no_docs):
    assert collect_sorted_tuples(with_secrets(no_docs)) == []


def test_sample_findings_match_reference(spark, sample_dir, sample_texts):
    def build_expected_row(doc_id, text):
        spans = sorted(reference_secrets(text), key=lambda span: span[1])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert collect_sorted_tuples(secret_findings(spark, sample_dir)) == sort_rows(
        build_expected_row(*row) for row in sample_texts.items()
    )
