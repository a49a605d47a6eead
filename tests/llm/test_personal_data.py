"""All addresses and numbers in this file are synthetic test data."""

import hashlib

from hypothesis import example, given, settings
from hypothesis import strategies as st

from listingloom.llm.identifiers import KINDS, mentions, find_validated_spans
from listingloom.llm.jobs import personal_data_findings
from listingloom.llm.personal_data import (
    BootstrapConfig,
    redact_personal_data,
    with_personal_data,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    reference_personal_data,
    collect_sorted_tuples,
    with_clashing_columns,
)

_FRAGMENTS = [
    *"@.-+ ()_aé😀٣019",
    "255",
    "256",
    "b.c",
    "1.2.",
    "4111 1111",
    "11111111",
    "+1 555",
    "a@b.c",
]


def _find_matches(docs_df, config=BootstrapConfig()):
    rows = collect_sorted_tuples(
        with_personal_data(docs_df, config).select("text", "personal_data")
    )
    return {
        (span["kind"], text[span["start"] : span["end"]])
        for text, spans in rows
        for span in spans
    }


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=16).map("".join))
@example("a@b.c_d@e.f 999.1.1.1.1 0001.2.3.4 4111-1111-1111-1111 +1 (555) 010-0000.")
def test_validated_spans_match_reference(text):
    assert list(find_validated_spans(text)) == reference_personal_data(text)


def test_scans_long_character_runs_in_linear_time():
    text = " ".join(
        [
            "a" * 300_000,
            "@",
            "7" * 300_000 + ".1.1.1",
            "x",
            "1 " * 100_000,
            "+1" + " " * 300_000,
            "a@b.c",
        ]
    )
    assert [kind for kind, *_ in mentions(text) if kind] == ["email"]


def test_bootstrapping_iteratively_discovers_identifiers_and_patterns(spark):
    local_numbers = [f"555-01{n:02d}" for n in range(20)]
    texts = [
        *(f"Please call me on +1 555 010 {n:04d}" for n in range(200)),
        *(f"Please call me on {number}" for number in local_numbers),
        *(f"Our hotline {number}" for number in local_numbers),
        "Our hotline (555) 019 999",
        "The sign read 555-0107 in red.",
        *(f"See order {n:08d}" for n in range(30)),
        "See order +1 555 010 9999",
        *["Invoice +1 555 010 7777"] * 50,
        "Invoice 2024-000123",
    ]
    docs_df = documents(spark, enumerate(texts))

    def find_inferred(config):
        return {span for span in _find_matches(docs_df, config) if span[0] != "phone"}

    assert find_inferred(BootstrapConfig(iterations=1)) == {
        ("likely_phone", number) for number in local_numbers
    }
    assert find_inferred(BootstrapConfig()) == {
        ("likely_phone", number) for number in [*local_numbers, "(555) 019 999"]
    }


def test_redaction_handles_edge_case_rows(spark, no_docs):
    text, redacted_text = (
        "😀 a.b@mail.example, 192.0.2.1 or +4111 1111 1111 1111",
        "😀 #, # or +#",
    )
    long_text = EDGE_CASE_ROWS[3][1]
    rows = [(20, text), (20, text), (None, text), (21, f"{long_text} {text}")]
    redacted_df = redact_personal_data(
        with_clashing_columns(documents(spark, [*rows, *EDGE_CASE_ROWS])), mark="#"
    )
    actual = collect_sorted_tuples(redacted_df)
    expected = [
        (doc_id, original.replace(text, redacted_text)) for doc_id, original in rows
    ]
    assert [row[:2] for row in actual] == sort_rows([*expected, *EDGE_CASE_ROWS])
    assert_columns_preserved(redacted_df, actual)
    assert collect_sorted_tuples(with_personal_data(no_docs)) == []


def test_findings_match_reference_on_sample_data(spark, sample_dir, sample_texts):
    rows = collect_sorted_tuples(personal_data_findings(spark, sample_dir))
    assert len(rows) == len(sample_texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_personal_data(sample_texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert spans.startswith(",".join(expected_spans))
        assert not spans or any(map(str.isdigit, sample_texts[doc_id]))
