"""Reconcile records from external exports against saved records as of the export time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, sha2, struct, when

from listingloom.functions.text import null_if_empty
from listingloom.operators.as_of import join_as_of
from listingloom.operators.keys import join_lookup
from listingloom.operators.records import deduplicate_records
from listingloom.sources.export_files import RECORD_KEY
from listingloom.sources.tables import RECORD_FIELDS, SIGHTING_ORDER
from listingloom.storage import materialize

_COMPARED_FIELDS = [name for name in RECORD_FIELDS if name != "listing_id"]


def reconcile(imported: DataFrame, saved: DataFrame) -> DataFrame:
    """Compare each imported record with its listing's latest saved record as of the file's ``written_at``.

    ``conflicts`` lists fields populated on both sides with different values, and ``gains`` lists fields populated
    only in the import. ``outcome`` is ``unknown`` if the listing was never saved, ``ahead`` if it was only saved
    later, and otherwise ``conflict``, ``adds`` or ``agrees``.
    """
    imported_values = materialize(
        imported.select(
            *RECORD_KEY, "listing_id", "written_at", _compared_values().alias("theirs")
        )
    )
    matched = join_as_of(
        imported_values, "written_at", saved, ["listing_id"], SIGHTING_ORDER
    )
    with_saved_values = join_lookup(
        matched,
        deduplicate_records(
            saved.select("record_id", _compared_values().alias("ours"))
        ),
        ["record_id"],
    )
    with_known_flag = join_lookup(
        with_saved_values,
        saved.select("listing_id", lit(True).alias("known")).distinct(),
        ["listing_id"],
    )

    def list_fields_where(predicate: Callable[[Column, Column], Column]) -> Column:
        field_names = [
            when(predicate(col("theirs")[name], col("ours")[name]), name)
            for name in _COMPARED_FIELDS
        ]
        return when(col("record_id").isNotNull(), concat_ws(",", *field_names))

    diff_columns = {
        "conflicts": list_fields_where(
            lambda imported_value, saved_value: imported_value != saved_value
        ),
        "gains": list_fields_where(
            lambda imported_value, saved_value: imported_value.isNotNull()
            & saved_value.isNull()
        ),
    }
    outcome = (
        when(col("known").isNull(), "unknown")
        .when(col("record_id").isNull(), "ahead")
        .when(col("conflicts") != "", "conflict")
        .when(col("gains") != "", "adds")
        .otherwise("agrees")
    )
    compared = with_known_flag.withColumns(diff_columns)
    return compared.select(
        *RECORD_KEY, "listing_id", "record_id", outcome.alias("outcome"), *diff_columns
    )


def _compared_values() -> Column:
    """Build a struct of the compared fields, null where empty. The description is hashed to reduce shuffle size."""
    values = {name: null_if_empty(name) for name in _COMPARED_FIELDS}
    values["description"] = sha2(values["description"], 256)
    return struct(*[value.alias(name) for name, value in values.items()])
