import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingloom.llm.configurations import (
    compute_lower_bound,
    plan_sequences,
    solve_relaxation,
)
from listingloom.llm.encoding import resolve_tokenizer_path
from listingloom.llm.jobs import TRAINING_TOKENIZER, packed_pieces
from listingloom.llm.packing import (
    assemble_sequences,
    pack_pieces,
    split_into_token_pieces,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_contiguous,
    sort_rows,
    pack_ids,
    collect_sorted_tuples,
)
from tests.support.tables import collect_rows


def _get_placements(plan, capacity):
    slots_by_length = np.zeros(capacity + 1)
    for configuration, count in plan.items():
        assert 0 < sum(length * copies for length, copies in configuration) <= capacity
        for length, copies in configuration:
            slots_by_length[length] += count * copies
    return slots_by_length


def _split_into_chunks(doc_id, ids, capacity):
    return [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for start in range(0, len(ids), capacity)
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 3, 17, 10**10]), min_size=1, max_size=30))
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    demand = np.array([0, *counts])
    relaxed_plan = solve_relaxation(demand)
    assert _get_placements(relaxed_plan, len(counts)) == pytest.approx(demand)
    assert compute_lower_bound(demand) <= relaxed_plan.total() * (1 + 1e-9)
    assert np.array_equal(_get_placements(plan_sequences(demand), len(counts)), demand)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    # Best-fit decreasing needs 11,000 sequences for this input.
    demand = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6000
    assert plan_sequences(demand).total() == 9000


def test_plan_is_near_optimal_for_lognormal_lengths():
    lengths = np.random.default_rng(0).lognormal(5, 1, 50_000).astype(int) % 1024 + 1
    assert (
        plan_sequences(np.bincount(lengths, minlength=1025)).total()
        <= 1.0005 * lengths.sum() / 1024
    )


def test_additional_passes_pack_medium_lengths_tightly():
    lengths = np.random.default_rng(0).integers(100, 312, 12_000)
    assert (
        plan_sequences(np.bincount(lengths, minlength=513)).total()
        <= 1.003 * lengths.sum() / 512
    )


@pytest.mark.parametrize(("shortest", "longest"), [(1, 512), (128, 400)])
def test_plan_is_near_optimal_when_short_pieces_are_scarce(shortest, longest):
    demand = np.bincount(
        np.random.default_rng(0).integers(shortest, longest + 1, 12_000), minlength=513
    )
    assert plan_sequences(demand).total() <= 1.001 * compute_lower_bound(demand) + 1


def test_lower_bound_accounts_for_unusable_capacity():
    assert compute_lower_bound(np.bincount([6, 6, 6], minlength=11)) == 3
    assert compute_lower_bound(np.bincount([7, 7, 4, 4, 4, 4, 4], minlength=11)) == 4


def test_splits_packs_and_assembles_edge_case_rows(odd_docs, word_tokenizer):
    packed_df = pack_pieces(
        split_into_token_pieces(
            odd_docs, resolve_tokenizer_path(TRAINING_TOKENIZER), 1, 128
        ),
        128,
    )
    rows = collect_rows(packed_df)
    assert sort_rows(
        (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in rows
    ) == sort_rows(
        (*piece[:3], pack_ids(piece[3]))
        for doc_id, text in EDGE_CASE_ROWS
        for piece in _split_into_chunks(
            doc_id,
            [*word_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            128,
        )
    )
    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }
    assert assert_contiguous(rows, 128) == len(sequences)
    for row in rows:
        sequence = sequences[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :].startswith(row["ids"])
        assert (row["doc_id"], row["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )


def test_packs_duplicate_pieces_and_preserves_columns(spark):
    schema = "length int, row string, lane string, rank string, offset string"
    pieces_df = spark.createDataFrame(
        [(3, "a", "b", None, "old")] * 900 + [(1, "a", "b", None, "old")] * 300, schema
    )
    rows = collect_rows(pack_pieces(pieces_df, 10))
    assert len(rows) == 1200 and assert_contiguous(rows, 10) == 300
    assert {(row["row"], row["lane"], row["rank"]) for row in rows} == {
        ("a", "b", None)
    }


def test_handles_empty_input_and_rejects_invalid_lengths(spark, no_docs):
    assert (
        collect_sorted_tuples(
            pack_pieces(
                split_into_token_pieces(
                    no_docs, resolve_tokenizer_path(TRAINING_TOKENIZER), 1, 16
                ),
                16,
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(
            spark.createDataFrame([(0,), (None,), (17,), (16,)], "length int"), 16
        )


def test_packs_sample_data_into_minimum_number_of_sequences(
    spark, sample_dir, sample_ids
):
    rows = collect_rows(packed_pieces(spark, sample_dir))
    assert sort_rows(tuple(row.values())[:5] for row in rows) == sort_rows(
        (*piece[:3], len(piece[3]), zlib.crc32(pack_ids(piece[3])))
        for doc_id, ids in sample_ids.items()
        for piece in _split_into_chunks(doc_id, ids, 4096)
    )
    assert assert_contiguous(rows, 4096) == math.ceil(
        sum(map(len, sample_ids.values())) / 4096
    )
