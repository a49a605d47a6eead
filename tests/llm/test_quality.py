import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from listingloom.llm.boosted_trees import BoostingConfig, fit_forest
from listingloom.llm.jobs import quality_scores
from listingloom.llm.quality import (
    filter_by_quality_score,
    score_documents,
    train_quality_model,
)
from listingloom.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.tables import read_table_rows


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def _predict_quality_scores(model, *texts):
    return model.probabilities(
        compute_text_statistics(pa.array([text or "" for text in texts]))
    ).tolist()


def _make_junk_text(seed):
    """Generate synthetic low-quality text."""
    return generate_text(seed, 50).replace(" ", " | ")


def test_computes_text_statistics():
    _, stats, empty_stats = compute_text_statistics(
        pa.array(["to be", "To be to be\nlonger!\nTo be to be", ""])
    )
    expected = {
        "words": 9,
        "upper_share": 2 / 31,
        "emphasis_share": 1 / 31,
        "mean_word_bytes": 23 / 9,
        "short_word_share": 8 / 9,
        "echoed_word_share": 4 / 9,
        "distinct_word_share": 3 / 9,
        "top_word_share": 4 / 9,
        "distinct_pair_share": 4 / 8,
        "top_pair_share": 4 / 8,
        "words_per_line": 3,
        "distinct_line_share": 2 / 3,
    }
    assert {name: stats[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert len(stats) == len(STATISTICS) and not empty_stats.any()


def test_forest_learns_interaction_from_noisy_labels_and_matches_reference_traversal():
    rng = np.random.default_rng(0)
    rows = rng.random((6000, 5))
    true_labels = (rows[:, 0] > 0.3) ^ (rows[:, 3] > 0.6)
    forest = fit_forest(
        rows[:5000], true_labels[:5000] ^ (rng.random(5000) < 0.05), BoostingConfig()
    )
    assert (
        np.mean((forest.probabilities(rows[5000:]) > 0.5) == true_labels[5000:]) > 0.98
    )

    def predict_by_traversal(row):
        logit = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return 1 / (1 + np.exp(-logit))

    assert forest.probabilities(rows[:40]) == pytest.approx(
        list(map(predict_by_traversal, rows[:40]))
    )


def test_quality_model_handles_noisy_labels_and_edge_case_rows(
    spark, odd_docs, no_docs
):
    examples = [
        (100 + n, _make_junk_text(n) if n % 2 else generate_text(n, 50))
        for n in range(120)
    ]
    labels = [(100 + n, 1 - n % 2) for n in range(120)]
    model = train_quality_model(
        documents(spark, examples), _labels(spark, labels), max_rows=100
    )
    ignored_labels = [(None, 0), (1, None), (2, 7), (6, 0), (6, 1), (999, 0)]
    minority_labels = [(doc_id, 1 - quality) for doc_id, quality in labels]
    noisy_labels_df = _labels(
        spark, [*labels, *labels, *minority_labels, *ignored_labels]
    )
    retrained_model = train_quality_model(
        documents(spark, [*EDGE_CASE_ROWS, *examples[::-1], *examples]),
        noisy_labels_df,
        max_rows=100,
    )
    assert np.array_equal(model.leaves, retrained_model.leaves)
    clean_score, junk_score = _predict_quality_scores(
        model, generate_text(500, 50), _make_junk_text(501)
    )
    assert clean_score > 0.7 and junk_score < 0.3

    scores = _predict_quality_scores(model, *(text for _, text in EDGE_CASE_ROWS))
    assert all(0 <= score <= 1 for score in scores)
    assert collect_sorted_tuples(score_documents(odd_docs, model)) == sort_rows(
        (row[0], score) for row, score in zip(EDGE_CASE_ROWS, scores)
    )
    filtered_df = filter_by_quality_score(odd_docs, model)
    rows = collect_sorted_tuples(filtered_df)
    assert [row[:2] for row in rows] == sort_rows(
        row for row, score in zip(EDGE_CASE_ROWS, scores) if score >= 0.7
    )
    assert_columns_preserved(filtered_df, rows)
    assert collect_sorted_tuples(score_documents(no_docs, model)) == []


def test_model_trained_without_labels_accepts_all_documents(spark, odd_docs):
    model = train_quality_model(odd_docs, _labels(spark, []))
    assert _predict_quality_scores(model, "", _make_junk_text(1)) == pytest.approx(
        [0.9, 0.9]
    )


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table_rows(sample_dir, "labels")
    holdout_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    scored_rows = collect_sorted_tuples(quality_scores(spark, sample_dir))
    is_correct = [
        is_holdout and predicted == holdout_labels[doc_id]
        for doc_id, is_holdout, _, predicted in scored_rows
        if doc_id in holdout_labels
    ]
    assert np.mean(is_correct) > 0.93 > np.mean(list(holdout_labels.values()))

    flipped_labels = [
        (
            {**row, "quality": 1 - row["quality"]}
            if row["doc_id"] in holdout_labels
            else row
        )
        for row in labels
    ]
    schema = pq.read_schema(f"{sample_dir}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_tuples(quality_scores(spark, str(tmp_path))) == scored_rows
