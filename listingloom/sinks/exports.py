"""Export sorted records in one or more formats, committing only if every format succeeds."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from listingloom.operators.keys import deduplicate_locally
from listingloom.operators.records import MAX_FLAT_COLUMNS, get_flat_header
from listingloom.sinks import workbooks
from listingloom.sinks.text_files import write_csv_files, write_json_files
from listingloom.storage import Folder, checkpoint_rows, staged_together

FORMATS = ("json", "csv", "xlsx")

_FLAT_WRITERS = {"csv": write_csv_files, "xlsx": workbooks.write_workbooks}

_log = logging.getLogger(__name__)


def export_records(
    records: DataFrame,
    sort_cols: Sequence[str],
    out: Folder,
    formats: Sequence[str] = FORMATS,
    drop_copies: bool = False,
    json_arrays: bool = False,
    max_columns: int = MAX_FLAT_COLUMNS,
) -> dict[str, Folder]:
    """Write each format to its own folder under ``out``, and return the written folders by format.

    Reading the files in name order yields records sorted by ``sort_cols``, which must uniquely identify a record.
    With ``drop_copies``, rows are deduplicated on those columns. Existing output is replaced only after every
    format is written. Empty input produces empty JSON and leaves existing CSV and Excel output unchanged.
    Raises an error if a flat format would need more than ``max_columns`` columns.
    """
    if unknown_formats := set(formats) - set(FORMATS):
        raise ValueError(
            f"Unknown export formats {sorted(unknown_formats)}; choose among {FORMATS}."
        )
    if drop_copies:
        partitioned_df = deduplicate_locally(records, sort_cols).repartitionByRange(
            *sort_cols
        )
        sorted_df = partitioned_df.dropDuplicates(list(sort_cols)).sortWithinPartitions(
            *sort_cols
        )
    else:
        sorted_df = records.orderBy(*sort_cols)
    if len(formats) > 1:
        records = sorted_df = checkpoint_rows(sorted_df)
        _log.info("Exporting %d listings", sorted_df.count())
    if "xlsx" in formats:
        max_columns = min(max_columns, workbooks.MAX_COLUMNS)
    header = (
        get_flat_header(records, sort_cols, max_columns)
        if _FLAT_WRITERS.keys() & formats
        else []
    )

    output_folders = {fmt: out / fmt for fmt in formats if fmt == "json" or header}
    with staged_together(out, list(output_folders)) as staging_dir:
        for fmt in output_folders:
            if fmt == "json":
                write_json_files(sorted_df, staging_dir / fmt, json_arrays)
            else:
                _FLAT_WRITERS[fmt](sorted_df, header, staging_dir / fmt)
    return output_folders
