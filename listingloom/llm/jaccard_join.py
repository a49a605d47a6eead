"""Find similar documents and their connected components with an exact Jaccard self-join on word shingle sets.

1. Identical sets are deduplicated, so exact duplicates are never paired.
2. A prefilter on each set's longest shingles prunes most sets, which have too many unique shingles to match.
3. The remaining sets are grouped by prefix, and pairs of groups are filtered and expanded (``prefix_groups``).
4. Each candidate pair is verified on its full sets. Shingles are compared by their 64-bit codes.

No step introduces false negatives. To find components, each set is first verified against a few likely matches,
and the join then skips all pairs already connected by those edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from listingloom.llm.batches import to_list_array, map_text, lengths_to_offsets
from listingloom.llm.prefix_groups import (
    group_by_prefix,
    find_leader_pairs,
    find_candidate_pairs,
)
from listingloom.llm.shingles import (
    BITMAP_WORDS,
    compute_parity_bitmaps,
    compute_set_digests,
    compute_shingle_sets,
)
from listingloom.llm.tables import (
    having_key,
    prepare_join_sides,
    lacking_key,
    make_temp_column_name,
)
from listingloom.operators.components import label_components
from listingloom.operators.keys import join_lookup
from listingloom.storage import materialize, release_shuffles, repartition_if_small

_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for two documents to match.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than ``words`` words is one
    shingle. Null or blank text has an empty set and matches nothing, not even its own duplicates.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must be from 1 to 100."
            )


NEAR_DUPLICATES = SimilarityConfig()


def find_similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    Rows are matched on text only, so repeated rows count as duplicates and a shared ID is not a match. Rows with null
    IDs match normally but never supply the component ID. Texts are not truncated, and other columns are ignored.
    """
    rows = _build_sketch_table(docs, similarity)
    min_ids = _min_per_component(
        rows, _find_set_components(docs, rows, similarity), col("row.doc_id")
    )
    return join_lookup(
        rows.select("row.doc_id", "size", "digest"), min_ids, ["digest"]
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("chosen", "doc_id").alias("component_id"),
    )


def deduplicate_by_component(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Keep the row with the smallest ID (nulls first) in each component, preserving all columns.

    Ties are broken by text hash, and only one copy of a repeated row is kept. All null or blank texts are kept.
    """
    rows = _build_sketch_table(docs, similarity)
    canonical_keys = _min_per_component(
        rows, _find_set_components(docs, rows, similarity), col("row")
    )
    key_counts = join_lookup(
        rows.groupBy("row", "digest").count(), canonical_keys, ["digest"], "inner"
    )
    is_canonical = col("row") == col("chosen")
    duplicate_keys = materialize(
        key_counts.filter(~is_canonical | (col("count") > 1)).select(
            "row", is_canonical.alias("stays")
        )
    )

    unaffected_docs = lacking_key(docs, _row_key(), duplicate_keys.select("row"), 32)
    canonical_duplicates = having_key(
        docs, _row_key(), duplicate_keys.filter("stays").select("row"), 32
    )
    key_col = make_temp_column_name()
    return unaffected_docs.union(
        canonical_duplicates.withColumn(key_col, _row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATES
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a mapping from each non-blank document to its set.

    The pairs have ``one``, ``other`` and ``jaccard``; the mapping has ``doc_id`` and ``set_no``. A cluster of n
    variants can produce O(n^2) pairs, so prefer :func:`find_similarity_components` if only clusters are needed.
    """
    rows = _build_sketch_table(docs, similarity)
    sets, members = _build_candidate_tables(docs, rows, similarity)
    unlabeled_members = members.withColumn("component", lit(None).cast("bigint"))
    edges = _verified(
        find_candidate_pairs(unlabeled_members, similarity.percent),
        sets,
        similarity.percent,
    )
    set_ids = (
        rows.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("row_no").alias("set_no"))
    )
    return edges, join_lookup(
        rows.select("row.doc_id", "digest"), set_ids, ["digest"], "inner"
    ).drop("digest")


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _build_sketch_table(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize each document's ``row`` key, ``row_no`` and the sketch fields from :func:`_compute_sketches`."""
    schema = "digest binary, size bigint, head array<bigint>, max_private bigint"
    sketch = map_text(partial(_compute_sketches, similarity), schema, _CHUNK_BYTES)
    sketches = repartition_if_small(docs.select("doc_id", "text")).select(
        _row_key().alias("row"), sketch.alias("sketch")
    )
    return materialize(
        sketches.select(
            "row", monotonically_increasing_id().alias("row_no"), "sketch.*"
        )
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute each set's digest, size, prefix (``head``) and limit on shingles unique to that prefix (``max_private``).

    At most ``d = size - min_overlap`` of a set's shingles are missing from a matching set, so its first ``d + k``
    contain their first k common shingles. The prefixes of matching sets therefore share at least as many shingles
    as the smaller of their two margins k.
    """

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * similarity.percent // 100)

    def prefix_margin(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(2 + sizes // 20, min_overlap(sizes))

    shingles, offsets = compute_shingle_sets(texts, similarity.words)
    sizes = np.diff(offsets)
    prefix_lengths = sizes - min_overlap(sizes) + prefix_margin(sizes)
    prefix_offsets = lengths_to_offsets(prefix_lengths)
    prefixes = shingles[
        np.arange(prefix_offsets[-1])
        + np.repeat(offsets[:-1] - prefix_offsets[:-1], prefix_lengths)
    ]
    return pa.StructArray.from_arrays(
        [
            compute_set_digests(shingles, offsets),
            sizes,
            to_list_array(prefixes, prefix_offsets),
            prefix_lengths - prefix_margin(min_overlap(sizes)),
        ],
        ["digest", "size", "head", "max_private"],
    )


def _build_candidate_tables(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialize the candidate sets and their prefix groups.

    Each step uses a lot of scratch space, so its shuffle files are released as soon as it finishes.
    """
    sets = _materialize_shingle_sets(docs, _find_candidate_sets(rows), similarity)
    release_shuffles(docs.sparkSession)
    members = materialize(group_by_prefix(sets, similarity.percent))
    release_shuffles(docs.sparkSession)
    return sets, members


def _find_candidate_sets(rows: DataFrame) -> DataFrame:
    """Return ``set_no`` and one ``row`` key per distinct set that shares enough prefix shingles to possibly match."""
    rows = rows.filter(col("size") > 0)
    distinct_sets = rows.groupBy("digest").agg(
        F.min("row_no").alias("set_no"), first("head").alias("head")
    )
    unique_shingle_counts = (
        distinct_sets.select("set_no", explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("set_no").alias("set_no"))
        .filter(col("holders") == 1)
        .groupBy("set_no")
        .count()
    )
    first_rows = rows.groupBy("digest").agg(
        F.min(struct("row_no", "row", "max_private")).alias("first")
    )
    set_stats = (
        first_rows.select("first.*")
        .withColumnRenamed("row_no", "set_no")
        .join(unique_shingle_counts, "set_no", "left")
    )
    return materialize(
        set_stats.filter(coalesce("count", lit(0)) <= col("max_private")).select(
            "set_no", "row"
        )
    )


def _materialize_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize ``set_no``, ``size``, ``bitmap`` and all ``shingles`` for each candidate set."""
    keyed_docs = docs.select(_row_key().alias("row"), "text")
    join_sides = prepare_join_sides(
        keyed_docs, col("row"), candidates.select("row", "set_no"), 40
    )
    texts = join_lookup(join_sides.candidates, join_sides.table, ["row"], "inner")
    schema = "size bigint, bitmap array<bigint>, shingles array<bigint>"
    set_struct = map_text(
        partial(_compute_set_structs, similarity), schema, _CHUNK_BYTES
    )
    sets = (
        texts.select("set_no", "text")
        .dropDuplicates(["set_no"])
        .select("set_no", set_struct.alias("set"))
    )
    return materialize(sets.select("set_no", "set.*"))


def _compute_set_structs(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, similarity.words)
    bitmaps = to_list_array(
        compute_parity_bitmaps(shingles, offsets),
        np.arange(len(offsets)) * BITMAP_WORDS,
    )
    columns = [pa.array(np.diff(offsets)), bitmaps, to_list_array(shingles, offsets)]
    return pa.StructArray.from_arrays(columns, ["size", "bitmap", "shingles"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their ``jaccard`` similarity."""
    for side in ("one", "other"):
        pairs = join_lookup(
            pairs,
            sets.select("set_no", "shingles").toDF(side, f"{side}_set"),
            [side],
            "inner",
        )
    overlap = size(array_intersect("one_set", "other_set")).cast("bigint")
    size_sum = size("one_set").cast("bigint") + size("other_set")
    edges = pairs.filter((100 + percent) * overlap >= percent * size_sum)
    return edges.select(
        "one", "other", (overlap / (size_sum - overlap)).alias("jaccard")
    )


def _find_set_components(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``set_no`` and ``component`` for at least every matched set. Each label is a member's ``set_no``."""
    percent = similarity.percent
    sets, members = _build_candidate_tables(docs, rows, similarity)

    seed_edges = materialize(
        _verified(find_leader_pairs(members, percent), sets, percent).drop("jaccard")
    )
    seed_vertices = seed_edges.select(
        explode(array("one", "other")).alias("set_no")
    ).distinct()
    members = materialize(
        members.join(
            label_components(seed_vertices, "set_no", seed_edges), "set_no", "left"
        )
    )

    seed_components = members.select(
        "set_no", coalesce("component", "set_no").alias("part")
    )
    cross_edges = _verified(find_candidate_pairs(members, percent), sets, percent)
    for side in ("one", "other"):
        cross_edges = join_lookup(
            cross_edges, seed_components.toDF(side, f"{side}_part"), [side], "inner"
        )
    merged_components = label_components(
        seed_components.select("part").distinct(),
        "part",
        cross_edges.select("one_part", "other_part"),
    )
    return join_lookup(seed_components, merged_components, ["part"]).drop("part")


def _min_per_component(
    rows: DataFrame, components: DataFrame, value: Column
) -> DataFrame:
    """Map each non-empty set's ``digest`` to the minimum ``value`` over its component's rows, as ``chosen``."""
    non_empty_rows = rows.filter(col("size") > 0)
    sets = non_empty_rows.groupBy("digest").agg(
        F.min("row_no").alias("set_no"), F.min(value).alias("own")
    )
    labeled_sets = materialize(
        sets.join(components, "set_no", "left").withColumn(
            "component", coalesce("component", "set_no")
        )
    )
    component_mins = labeled_sets.groupBy("component").agg(F.min("own").alias("chosen"))
    return join_lookup(labeled_sets, component_mins, ["component"], "inner").select(
        "digest", "chosen"
    )
