"""Generate candidate pairs for a set similarity join using grouped prefix filtering.

Follows Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). With shingles sorted by ascending
frequency, two similar sets must share a shingle among their first few, the prefix. Sets with the same size and
prefix behave identically in every filter, so they are grouped: filters run on pairs of groups, and only the pairs
that pass are expanded into their members. A shingle unique to one set can never match, so it counts toward the
prefix length but its value is ignored. This collapses most variants of a text into a few groups.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from listingloom.llm.shingles import BITMAP_WORDS
from listingloom.operators.keys import join_lookup
from listingloom.storage import materialize

# Frequent shingles and large groups are salted into buckets of about this many rows to spread skewed joins over tasks.
LANE_ROWS = 512


def min_overlap(size: Column, percent: int) -> Column:
    """Return the minimum number of shingles that a set must share with any similar set."""
    return ceil(size.cast("bigint") * percent / 100)


def group_by_prefix(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``set_no``, ``size``, ``bitmap``, ``group`` and ``prefix`` for each set that could have a match.

    The prefix contains only shingles shared with other sets; ``n_shared`` counts those across the whole set.
    """
    shingles = sets.select("set_no", explode("shingles").alias("shingle"))
    frequencies = shingles.groupBy("shingle").count().filter(col("count") > 1)
    rare_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared = (
        join_lookup(shingles, frequencies, ["shingle"], "inner")
        .groupBy("set_no")
        .agg(rare_first.alias("shared"))
    )

    prefix_length = (F.size("shared") - min_overlap(col("size"), percent) + 1).cast(
        "int"
    )
    return (
        shared.join(sets.drop("shingles"), "set_no")
        .filter(prefix_length > 0)
        .withColumns(
            {
                "n_shared": F.size("shared"),
                "prefix": F.slice("shared", 1, prefix_length),
            }
        )
        .withColumn("group", xxhash64("size", "prefix"))
        .drop("shared")
    )


def find_leader_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pair each set with up to three likely matches: the leaders of its group and its first and last prefix shingles.

    A shingle's leader is the set in which it appears earliest, which is the least modified variant of a text.
    """
    sketch = struct("set_no", "size", "bitmap")
    all_keys = posexplode(array_append("prefix", col("group"))).alias("place", "key")
    sort_key = struct(col("size") - col("n_shared") + col("place"), "set_no")
    leaders = (
        members.select("*", all_keys)
        .groupBy("key")
        .agg(F.min(sort_key)["set_no"].alias("leader"))
    )
    keys = array("group", element_at("prefix", 1), element_at("prefix", -1))
    matched = join_lookup(
        members.select(sketch.alias("one"), explode(keys).alias("key")),
        leaders,
        ["key"],
        "inner",
    )
    pairs = join_lookup(
        matched,
        members.select("set_no", sketch).toDF("leader", "other"),
        ["leader"],
        "inner",
    )
    return _select_distinct_set_pairs(pairs.filter(_may_be_similar(percent)))


def find_candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return all pairs of sets that pass the filters, excluding pairs with the same non-null ``component``.

    A cell holds the members of a group that share a ``component`` value, where null means unassigned.
    """
    members = members.withColumn("cell", xxhash64("group", "component"))
    grouped = members.groupBy("cell", "component", "size", "n_shared", "prefix")
    cells = materialize(grouped.agg(_salt_count(count("*")).alias("lanes")))
    salted_members = join_lookup(
        members, cells.select("cell", "lanes"), ["cell"], "inner"
    ).select(
        "cell",
        _hash_salt("set_no", "lanes").alias("lane"),
        struct("set_no", "size", "bitmap").alias("member"),
    )

    def expand_side(pairs: DataFrame, side: str) -> DataFrame:
        salted_pairs = pairs.select(
            "one",
            "other",
            f"{side}.cell",
            _explode_salts(f"{side}.lanes").alias("lane"),
        )
        return salted_pairs.join(salted_members, ["cell", "lane"]).withColumn(
            side, col("member")
        )

    pairs = reduce(expand_side, ("one", "other"), _find_cell_pairs(cells, percent))
    return _select_distinct_set_pairs(pairs.filter(_may_be_similar(percent)))


def _find_cell_pairs(cells: DataFrame, percent: int) -> DataFrame:
    """Return the cell pairs (``one``, ``other``) that pass the prefix and positional filters.

    For each shingle, cells in the most frequent component need not be compared with each other. The cost of a large
    connected component therefore scales with the number of cells outside it.
    """
    postings = cells.select("*", posexplode("prefix").alias("place", "shingle")).select(
        "shingle",
        "component",
        struct(
            struct("cell", "lanes").alias("cell"),
            "component",
            col("size").cast("bigint").alias("size"),
            (col("n_shared") - col("place")).cast("bigint").alias("rest"),
            get("prefix", col("place") - 1).alias("previous"),
        ).alias("posting"),
    )
    component_rank = when(col("component").isNotNull(), struct("count", "component"))
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(F.sum("count").alias("everyone"), F.max(component_rank).alias("main"))
        .withColumn("outsiders", col("everyone") - coalesce("main.count", lit(0)))
        .filter(col("outsiders") > 0)
        .withColumns(
            {
                "rows": _salt_count(col("outsiders")),
                "columns": _salt_count(col("everyone")),
            }
        )
    )
    eligible = join_lookup(postings, shingle_stats, ["shingle"], "inner")
    non_main_postings = eligible.filter(
        _differs_or_null(col("component"), col("main.component"))
    ).select(
        "shingle",
        _hash_salt("posting.cell", "rows"),
        _explode_salts("columns"),
        "posting",
    )
    all_postings = eligible.select(
        "shingle",
        _explode_salts("rows"),
        _hash_salt("posting.cell", "columns"),
        "posting",
    )

    join_keys = ["shingle", "row", "column"]
    left, right = col("one"), col("other")
    # Only a pair's first common shingle matters, so skip matches whose preceding shingles are also equal.
    may_be_first = _differs_or_null(left["previous"], right["previous"])
    position_filter = (100 + percent) * least(
        left["rest"], right["rest"]
    ) >= percent * (left["size"] + right["size"])
    return (
        non_main_postings.toDF(*join_keys, "one")
        .join(all_postings.toDF(*join_keys, "other"), join_keys)
        .filter(
            _differs_or_null(left["component"], right["component"])
            & may_be_first
            & position_filter
        )
        .select(
            least(left["cell"], right["cell"]).alias("one"),
            greatest(left["cell"], right["cell"]).alias("other"),
        )
        .distinct()
    )


def _may_be_similar(percent: int) -> Column:
    """Check that ``one`` and ``other`` are different sets that pass the size and bitmap filters."""
    left, right = col("one"), col("other")
    bit_counts = [
        bit_count(left["bitmap"][word].bitwiseXOR(right["bitmap"][word]))
        for word in range(BITMAP_WORDS)
    ]
    min_distance = greatest(
        reduce(add, bit_counts), F.abs(left["size"] - right["size"])
    )
    within_threshold = (100 + percent) * min_distance <= (100 - percent) * (
        left["size"] + right["size"]
    )
    return (left["set_no"] != right["set_no"]) & within_threshold


def _select_distinct_set_pairs(pairs: DataFrame) -> DataFrame:
    id_columns = ("one.set_no", "other.set_no")
    return pairs.select(
        greatest(*id_columns).alias("one"), least(*id_columns).alias("other")
    ).distinct()


def _differs_or_null(left: Column, right: Column) -> Column:
    """Return true if the values differ or either is null."""
    return coalesce(left != right, lit(True))


def _salt_count(rows: Column) -> Column:
    return ceil(rows / LANE_ROWS)


def _hash_salt(key: str, salt_count_col: str) -> Column:
    return pmod(xxhash64(key), col(salt_count_col))


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_col) - 1))
