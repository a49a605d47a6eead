"""Represent listing records as key-value pairs and flatten them into a wide table with a dynamic schema."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from listingloom.functions.binding import bind
from listingloom.functions.labels import entry
from listingloom.operators.phones import needs_phone_lookup
from listingloom.operators.sliced_window import with_exclusive_prefix_sum
from listingloom.sources.tables import (
    ARTICLE_FIELDS,
    CARD_FIELDS,
    HEADER_FIELDS,
    RECORD_FIELDS,
)

# Any bold phrase on a page becomes a label, so cap the number of column names collected to the driver.
MAX_FLAT_COLUMNS = 100_000


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``. Rows sharing an id are copies; separate observations of a listing are kept."""
    return records.dropDuplicates(["record_id"])


def text_members() -> Column:
    """Return a record's non-null fields and labels as ``(key, value)`` pairs in export order, excluding the phone."""

    def field_entries(names: Sequence[str]) -> Column:
        return array(*[entry(lit(name), col(name)) for name in names])

    entries = concat(
        field_entries([*CARD_FIELDS, *HEADER_FIELDS]),
        coalesce("attrs", array()),
        field_entries(ARTICLE_FIELDS),
    )
    return F.filter(entries, lambda member: member["value"].isNotNull())


def has_phone_member() -> Column:
    """Return whether a record includes the phone field: it has a number or its lookup was unsuccessful."""
    return col("phone").isNotNull() | needs_phone_lookup()


def member_names() -> Column:
    """Return the ordered column names that a record contributes to the flat table."""

    def name_if_present(name: str, is_present: Column) -> Column:
        return when(is_present, lit([name])).otherwise(array())

    def non_null_names(names: Sequence[str]) -> list[Column]:
        return [name_if_present(name, col(name).isNotNull()) for name in names]

    labels = coalesce("attrs.key", array())
    phone = name_if_present("phone", has_phone_member())
    return concat(
        lit(list(CARD_FIELDS)),
        *non_null_names(HEADER_FIELDS),
        labels,
        *non_null_names(ARTICLE_FIELDS),
        phone,
    )


def discover_columns(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each column name, numbered by first occurrence, with the count of records that contain it.

    ``order_by`` must uniquely identify a record; duplicates are counted once.
    """
    names = _find_first_occurrences(
        _get_layouts(records, order_by).distinct(), order_by
    )
    numbered = with_exclusive_prefix_sum(names, ["first_seen"], "column_no", lit(1))
    return numbered.select("column_name", col("column_no").cast("int"), "records")


def get_flat_header(
    records: DataFrame, order_by: Sequence[str], max_columns: int = MAX_FLAT_COLUMNS
) -> list[str]:
    """Return the flat table's column names in order of first occurrence, or an empty list for empty input."""
    names = _find_first_occurrences(_get_layouts(records, order_by), order_by)
    header = names.orderBy("first_seen").select("column_name").take(max_columns + 1)
    if len(header) > max_columns:
        raise ValueError(
            f"The records need more than {max_columns:,} columns; merge their labels or export JSON."
        )
    return [row.column_name for row in header]


def non_empty_cells(header: Sequence[str]) -> Column:
    """Return a record's non-empty values as ``(position, value)`` structs, sorted by position in ``header``.

    Records are sparse, so cells are never built for the columns a record lacks.
    """
    positions = map_from_arrays(
        lit(list(header)), sequence(lit(0), lit(len(header) - 1))
    )
    names = concat(lit(list(RECORD_FIELDS)), coalesce("attrs.key", array()))
    values = concat(array(*RECORD_FIELDS), coalesce("attrs.value", array()))
    cells = zip_with(
        names, values, lambda name, value: _cell(try_element_at(positions, name), value)
    )
    return sort_array(F.filter(cells, lambda cell: cell["value"] != ""))


def header_cells(header: Sequence[str]) -> Column:
    """Return the header names in the same format as :func:`non_empty_cells`."""
    return transform(lit(list(header)), lambda name, position: _cell(position, name))


def pivot_to_wide(
    records: DataFrame, header: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` followed by one string column per header name.

    Names may be empty, contain dots or differ only in case, so each column is aliased to its position plus
    a sanitized name. The original name is stored as ``label`` in the column metadata.
    """
    names = lit(list(header)).cast("array<string>")
    label_values = bind(
        map_from_entries("attrs"),
        lambda attr_map: transform(names, lambda name: attr_map[name]),
    )

    def build_column(position: int, name: str) -> Column:
        label_value = get("_labels", position)
        value = coalesce(name, label_value) if name in RECORD_FIELDS else label_value
        return value.alias(_column_name(position, name), metadata={"label": name})

    columns = [build_column(position, name) for position, name in enumerate(header)]
    return records.withColumn("_labels", label_values).select(
        *passthrough_cols, *columns
    )


def get_wide_column_mapping(wide_df: DataFrame) -> dict[str, str]:
    """Map each original field or label name to its column name in the wide table."""
    return {
        field.metadata["label"]: field.name
        for field in wide_df.schema
        if "label" in field.metadata
    }


def stack_batches(**batches: DataFrame) -> DataFrame:
    """Union the batches by column name, adding the batch name as ``source`` and filling missing columns with null."""
    tagged = [
        batch.select(lit(source).alias("source"), "*")
        for source, batch in batches.items()
    ]
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), tagged
    )


def _cell(position: Column, value: Column) -> Column:
    return struct(position.alias("position"), value.alias("value"))


def _get_layouts(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return records.select(*order_by, to_json(member_names()).alias("layout"))


def _find_first_occurrences(layouts: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Find each column's first occurrence and count. Most records share a layout, so aggregate before exploding."""
    return (
        layouts.groupBy("layout")
        .agg(F.min(struct(*order_by)).alias("record"), count("*").alias("records"))
        .select(
            "record",
            "records",
            posexplode(from_json("layout", "array<string>")).alias(
                "pos", "column_name"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.min(struct("record", "pos")).alias("first_seen"),
            F.sum("records").alias("records"),
        )
    )


def _column_name(position: int, name: str) -> str:
    return "_".join([f"c{position:03d}", *re.findall(r"\w+", name.lower())])[:64]
