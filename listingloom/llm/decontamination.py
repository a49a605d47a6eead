"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. Documents and
benchmark items that share a seed are aligned at the seed hit and compared word by word. The masks are
lossless in the sense of Kucherov, Noé and Roytberg, "Multiseed lossless filtration" (2005): for any placement
of substitutions in an overlap, at least one seed avoids them all. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from listingloom.functions.binding import bind, add_pushdown_barrier
from listingloom.llm.tables import (
    attach_lookup_column,
    content_id,
    having_key,
    prepare_join_sides,
    lacking_key,
    text_or_empty,
)
from listingloom.operators.keys import broadcast_if_small
from listingloom.storage import materialize, repartition_if_small

_WORD_SEPARATOR = r"[^a-z\p{L}\p{M}\p{N}]+"


def _get_mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    Benchmark items are seeded at every word and documents every ``stride`` words. An item shorter than the window
    must appear in full, with no more substitutions than the masks are guaranteed to tolerate at that length.
    """

    masks: tuple[str, ...] = ("11100011", "11010011")
    stride: int = 2
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if not self._is_lossless(self.window, self.substitutions):
            raise ValueError(
                f"These masks can miss {self.window} words with {self.substitutions} substitutions."
            )

    @property
    def min_words(self) -> int:
        """Minimum word count for a benchmark item to be included in the search."""
        return min(map(len, self.masks)) + self.stride - 1

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in ``length`` words, or -1 if that is too short to detect."""
        return (
            sum(
                self._is_lossless(length, count)
                for count in range(min(self.substitutions, length) + 1)
            )
            - 1
        )

    def _is_lossless(self, length: int, substitutions: int) -> bool:
        for phase in range(self.stride):
            seeds = [
                {start + offset for offset in _get_mask_positions(mask)}
                for mask in self.masks
                for start in range(phase, length - len(mask) + 1, self.stride)
            ]
            for mismatch_positions in combinations(range(length), substitutions):
                if not any(seed.isdisjoint(mismatch_positions) for seed in seeds):
                    return False
        return True


DEFAULT_SEED_CONFIG = SeedConfig()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """Return one row per document row, benchmark item and alignment that contains an overlap.

    The output has ``doc_id``, ``content_id``, ``item_id``, the overlap's ``first_word`` and exclusive ``end_word``
    positions in the document, and its ``matched_words`` count. Words are lowercased alphanumeric sequences.
    Null texts never match. Items under ``config.min_words`` words are skipped because they match clean text by chance.
    Benchmark items are deduplicated, IDs may be null, and texts are never truncated.
    """
    items = materialize(
        benchmark.select("item_id", _split_words().alias("item_words"))
        .filter(size("item_words") >= config.min_words)
        .distinct()
        .withColumn("item_no", monotonically_increasing_id())
    )
    texts = repartition_if_small(docs.select("doc_id", "text")).withColumn(
        "text_key", xxhash64("text")
    )
    alignments = materialize(_find_alignments(texts, items, config))

    candidate_docs = having_key(
        texts, col("text_key"), alignments.select("text_key").distinct(), 8
    )
    item_bytes = octet_length(array_join("item_words", "")) + 16 * size("item_words")
    aligned = (
        candidate_docs.select(
            "doc_id",
            "text_key",
            content_id().alias("content_id"),
            _split_words().alias("words"),
        )
        .join(broadcast_if_small(alignments, 24), "text_key")
        .select(
            "doc_id",
            "content_id",
            "item_no",
            "first",
            "skipped",
            _aligned_words().alias("words"),
        )
        .join(broadcast_if_small(items, item_bytes), "item_no")
    )
    matched_positions = _matched_positions(config).alias("matched")
    verified = add_pushdown_barrier(
        aligned.select("doc_id", "content_id", "item_id", "first", matched_positions)
    )
    return verified.filter(size("matched") > 0).select(
        "doc_id",
        "content_id",
        "item_id",
        (col("first") + array_min("matched")).alias("first_word"),
        (col("first") + array_max("matched") + 1).alias("end_word"),
        size("matched").alias("matched_words"),
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """Report ``doc_id``, ``contaminated`` and ``n_items`` (overlapping items) for every row, including duplicates.

    ``item_id`` and ``matched_words`` describe the longest overlap, with ties broken by the highest ID. They are null
    and 0 for clean documents. Items with a null ID count as a single item. Extra columns are ignored.
    """
    summary = struct(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max(struct("matched_words", "item_id")).alias("longest"),
    )
    stats = materialize(
        find_benchmark_overlaps(docs, benchmark, config)
        .groupBy("content_id")
        .agg(summary.alias("found"))
    )
    return attach_lookup_column(
        docs.select("doc_id", "text"),
        content_id(),
        broadcast_if_small(stats, 96),
        "found",
    ).select(
        "doc_id",
        col("found").isNotNull().alias("contaminated"),
        coalesce("found.n_items", lit(0)).alias("n_items"),
        coalesce("found.longest.matched_words", lit(0))
        .cast("bigint")
        .alias("matched_words"),
        "found.longest.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """Drop rows that overlap a benchmark item, preserving all columns. An empty benchmark keeps every row."""
    contaminated_ids = materialize(
        find_benchmark_overlaps(docs, benchmark, config).select("content_id").distinct()
    )
    return lacking_key(docs, content_id(), contaminated_ids, 40)


def _split_words() -> Column:
    return array_remove(split(lower(text_or_empty()), _WORD_SEPARATOR), "")


def _explode_seeds(df: DataFrame, masks: tuple[str, ...], stride: int) -> DataFrame:
    """Explode ``words`` into one row per ``seed``, with the seed's start position in ``place``."""
    words, position = col("words"), col("place")
    last_start = size(words) - min(map(len, masks))
    positions = when(last_start >= 0, sequence(lit(0), last_start, lit(stride)))
    hashes = [
        xxhash64(
            lit(mask_index),
            *[get(words, position + offset) for offset in _get_mask_positions(mask)],
        )
        for mask_index, mask in enumerate(masks)
    ]
    return (
        df.withColumn("place", explode(positions))
        .withColumn("seed", explode(array(*hashes)))
        .drop("words")
    )


def _find_alignments(
    texts: DataFrame, items: DataFrame, config: SeedConfig
) -> DataFrame:
    """Join texts and benchmark items on shared seeds to find distinct candidate alignments.

    Each alignment pairs ``length`` item words from offset ``skipped`` with the text's words from offset ``first``.
    """
    item_words = items.select(
        "item_no", size("item_words").alias("length"), col("item_words").alias("words")
    )
    item_seeds = _explode_seeds(item_words, config.masks, 1).withColumnRenamed(
        "place", "item_place"
    )
    text_seeds = _explode_seeds(
        texts.select("text_key", _split_words().alias("words")),
        config.masks,
        config.stride,
    )
    sides = prepare_join_sides(
        text_seeds,
        col("seed"),
        item_seeds.select("seed", "item_no", "length", "item_place"),
        32,
    )
    shift = col("place") - col("item_place")
    text_offset = greatest(shift, lit(0))
    item_offset = greatest(-shift, lit(0))
    return (
        sides.candidates.join(sides.table, "seed")
        .withColumns(
            {
                "first": text_offset,
                "skipped": item_offset,
                "length": col("length") - item_offset,
            }
        )
        .select("text_key", "item_no", "first", "skipped", "length")
        .distinct()
    )


def _aligned_words() -> Column:
    return F.slice("words", col("first") + 1, col("length"))


def _matched_positions(config: SeedConfig) -> Column:
    """Return the positions of aligned words that match and fall in a window within the substitution tolerance."""
    window = least(size("item_words"), lit(config.window))
    tolerance = get(
        lit([config.tolerance(length) for length in range(config.window + 1)]), window
    )
    item_words = F.slice("item_words", col("skipped") + 1, size("words"))

    def find_positions(matches: Column) -> Column:
        def is_overlap(start: Column) -> Column:
            return (
                size(array_remove(F.slice(matches, start + 1, window), True))
                <= tolerance
            )

        starts = when(
            size(matches) >= window,
            F.filter(sequence(lit(0), size(matches) - window), is_overlap),
        )
        covered = array_distinct(
            flatten(
                transform(starts, lambda start: sequence(start, start + window - 1))
            )
        )
        return F.filter(covered, lambda position: get(matches, position))

    return bind(
        zip_with(
            "words", item_words, lambda doc_word, item_word: doc_word == item_word
        ),
        find_positions,
    )
