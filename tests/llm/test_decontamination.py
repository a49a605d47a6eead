import random
import re
from itertools import combinations

import pytest

from listingloom.llm.decontamination import (
    DEFAULT_SEED_CONFIG,
    SeedConfig,
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
)
from listingloom.llm.jobs import benchmark_contamination
from listingloom.operators import keys
from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_words,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.tables import get_physical_plan, read_table_rows


def _make_benchmark(spark, rows):
    return documents(spark, rows, "item_id")


def _reference_overlap(text, item):
    """Check by brute force whether any n-gram of the item matches the text within the mismatch tolerance."""
    words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    size = min(13, len(item_words))
    return any(
        sum(words[start + k] != item_words[item_start + k] for k in range(size))
        <= DEFAULT_SEED_CONFIG.tolerance(size)
        for start in range(len(words) - size + 1)
        for item_start in range(len(item_words) - size + 1)
    )


def test_tolerates_two_substitutions_at_any_position_but_not_three(spark):
    item = generate_text(1, 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"{prefix} {replace_words(item, positions)} end"
        for positions in edits
        for prefix in ("one", "one two")
    ]
    report_df = build_contamination_report(
        documents(spark, enumerate(texts)), _make_benchmark(spark, [(5, item)])
    )
    assert collect_sorted_tuples(report_df) == sort_rows(
        (
            (doc_id, True, 1, 11, 5)
            if len(edits[doc_id // 2]) == 2
            else (doc_id, False, 0, 0, None)
        )
        for doc_id in range(len(texts))
    )


@pytest.mark.parametrize("max_broadcast", [keys.MAX_BROADCAST_BYTES, -1])
def test_overlaps_match_brute_force_with_and_without_broadcast(
    spark, monkeypatch, configure, max_broadcast
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", max_broadcast)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    items = [
        " ".join(rng.choices("abc", k=length))
        for length in (3, 8, 9, 10, 11, 12, 13, 14, 20, 30)
    ]
    texts = [
        " ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(120)
    ] + items
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), _make_benchmark(spark, enumerate(items))
    )
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if _reference_overlap(text, item)
    }
    assert (
        set(collect_sorted_tuples(overlaps_df.select("doc_id", "item_id"))) == expected
    )
    assert 15 < len(expected) < 200


def test_locates_overlap_ignoring_case_and_punctuation(spark, written_plans):
    item = f"{generate_text(1, 20)} été {generate_text(3, 9)}"
    passage = replace_words(item, [15]).split()[4:]
    text = f"{generate_text(2, 7)}\n" + "!! ".join(passage).upper()
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [(1, text)]), _make_benchmark(spark, [(2, item)])
    )
    assert collect_sorted_tuples(overlaps_df.drop("content_id")) == [(1, 2, 7, 33, 25)]
    plans = "".join([*written_plans, get_physical_plan(overlaps_df)])
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plans)


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark, odd_docs):
    suffix = " ".join(generate_text(4, 40_000).split()[-15:])
    items = [
        (1, None),
        (2, ""),
        (3, generate_text(6, 20)),
        (3, generate_text(6, 20)),
        (4, generate_text(6, 20)),
        (None, generate_text(8, 14)),
    ]
    benchmark_df = _make_benchmark(
        spark, [*items, (5, suffix), (6, generate_text(70, 13))]
    )
    overlap_stats = {
        generate_text(6, 50): (2, 20, 4),
        generate_text(8, 50): (1, 14, None),
        generate_text(4, 40_000): (1, 15, 5),
    }
    overlap_stats[generate_text(70, 50)] = (1, 13, 6)
    assert collect_sorted_tuples(
        build_contamination_report(odd_docs, benchmark_df)
    ) == sort_rows(
        (doc_id, text in overlap_stats, *overlap_stats.get(text, (0, 0, None)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    rows = collect_sorted_tuples(clean_df)
    assert [row[:2] for row in rows] == sort_rows(
        row for row in EDGE_CASE_ROWS if row[1] not in overlap_stats
    )
    assert_columns_preserved(clean_df, rows)


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(odd_docs, _make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert (
        collect_sorted_tuples(
            build_contamination_report(
                no_docs, _make_benchmark(spark, [(1, generate_text(1, 20))])
            )
        )
        == []
    )


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        SeedConfig(masks=("11111",), stride=1)


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    items = {
        row["item_id"]: row["text"] for row in read_table_rows(sample_dir, "benchmark")
    }
    flagged = {
        row[0]: row[-1]
        for row in collect_sorted_tuples(benchmark_contamination(spark, sample_dir))
        if row[1]
    }
    verbatim = {
        doc_id
        for doc_id, text in sample_texts.items()
        if any(item in text for item in items.values())
    }
    assert verbatim and verbatim <= flagged.keys()
    assert all(
        _reference_overlap(sample_texts[doc_id], items[flagged[doc_id]])
        for doc_id in flagged.keys() - verbatim
    )
