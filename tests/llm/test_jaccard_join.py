import random

import pytest

from listingloom.llm import jaccard_join, prefix_groups
from listingloom.llm.jaccard_join import (
    SimilarityConfig,
    deduplicate_by_component,
    find_similar_pairs,
    find_similarity_components,
)
from listingloom.llm.jobs import close_copies
from listingloom.operators import keys
from listingloom.storage import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_words,
    assert_columns_preserved,
    documents,
    sort_rows,
    reference_components,
    reference_links,
    reference_shingles,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)


def _make_near_duplicate_texts():
    """Generate near-duplicates with shared boilerplate by replacing, dropping and appending words.

    Many pairs are close to the similarity threshold.
    """
    rng, texts = random.Random(0), []
    for cluster_id in range(14):
        variants = [
            f"{generate_text(99, rng.choice([0, 12]))} {generate_text(cluster_id, rng.choice([2, 9, 30, 70, 150]))}".strip()
        ]
        for i in range(18):
            parent = rng.choice(variants)
            words = parent.split(" ")
            mutations = [
                replace_words(
                    parent, [rng.randrange(len(words))], rng.choice([i, "same"])
                ),
                " ".join(words[: max(1, len(words) - rng.randint(1, 6))]),
                f"{parent} {generate_text(rng.randrange(3), rng.randint(1, 5))}",
                parent.upper().replace(" ", "\n "),
            ]
            variants.append(rng.choices(mutations, [6, 2, 2, 1])[0])
        texts += variants
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_finds_all_similar_pairs(spark, monkeypatch, words, percent):
    monkeypatch.setattr(prefix_groups, "LANE_ROWS", 3)
    rows = _make_near_duplicate_texts()
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(words, percent)
    )
    set_id_by_doc = dict(collect_sorted_tuples(membership_df))
    sets = [reference_shingles(text, words) for _, text in rows]
    expected = {
        (
            *sorted((set_id_by_doc[a], set_id_by_doc[b]), reverse=True),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in reference_links(sets, percent)
        if sets[a] != sets[b]
    }
    assert len(set(set_id_by_doc.values())) == len(set(sets))
    assert collect_sorted_tuples(pairs_df) == sort_rows(expected)
    assert len(expected) > 50


def test_components_match_brute_force_without_broadcast(spark, monkeypatch, configure):
    monkeypatch.setattr(prefix_groups, "LANE_ROWS", 3)
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    boundary_rows = [
        (1000, generate_text(50, 102)),
        (1001, generate_text(50, 92)),
        (1002, generate_text(51, 102)),
        (1003, generate_text(51, 91)),
    ]
    rows = [
        *_make_near_duplicate_texts(),
        *boundary_rows,
        *EDGE_CASE_ROWS,
        (2000, generate_text(8, 50)),
        (2001, "É a"),
        (2002, "é A"),
    ]
    actual = collect_sorted_tuples(
        find_similarity_components(
            with_clashing_columns(documents(spark, rows)), SimilarityConfig(3, 90)
        )
    )
    assert actual == reference_components(rows, 3, 90)
    assert {
        (1001, 90, 1000),
        (1003, 89, 1003),
        (None, 48, 2000),
        (2002, 1, 2002),
        (2, 0, 2),
    } <= set(actual)


def test_verified_pair_count_is_linear_in_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append((materialized_df := materialize(pairs_df)).count())
        return original_verify(materialized_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    base_text = generate_text(1, 200)
    variants = [replace_words(base_text, [i % 200], i) for i in range(1200)]
    dissimilar_texts = [
        f"{generate_text(2, 60)} {generate_text(seed, 40)}" for seed in range(10, 400)
    ]
    rows = list(enumerate([*variants, *[variants[0]] * 800, *dissimilar_texts]))
    actual = collect_sorted_tuples(
        find_similarity_components(documents(spark, rows)).select(
            "doc_id", "component_id"
        )
    )
    assert actual == sort_rows(
        (doc_id, 0 if doc_id < 2000 else doc_id) for doc_id, _ in rows
    )
    assert sum(pair_counts) < 4 * len(variants)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(20, 100)
    rows = [
        *EDGE_CASE_ROWS,
        (2, ""),
        (22, text),
        (21, replace_words(text, [50])),
        (23, text),
        (30, generate_text(8, 50)),
    ]
    deduplicated_df = deduplicate_by_component(
        with_clashing_columns(documents(spark, rows))
    )
    actual = collect_sorted_tuples(deduplicated_df)
    assert [row[:2] for row in actual] == sort_rows(
        [*set(EDGE_CASE_ROWS), (2, ""), (21, replace_words(text, [50]))]
    )
    assert_columns_preserved(deduplicated_df, actual)


def test_handles_empty_input(no_docs):
    assert collect_sorted_tuples(find_similarity_components(no_docs)) == []


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percentage"):
        SimilarityConfig(5, 0)


def test_near_duplicates_match_reference_on_sample_data(
    spark, sample_dir, sample_texts
):
    assert collect_sorted_tuples(
        close_copies(spark, sample_dir)
    ) == reference_components(list(sample_texts.items()), 3, 90)
