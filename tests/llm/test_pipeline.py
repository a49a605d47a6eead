import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from listingloom.llm.tables import CORPUS_SCHEMAS
from listingloom.storage import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_words,
    assert_columns_preserved,
    assert_contiguous,
    documents,
    sort_rows,
    pack_ids,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support.tables import collect_rows


def _write_tables(spark, data_dir, **tables):
    for name, schema in CORPUS_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path, word_tokenizer):
    clean = {n: generate_text(n, 120) for n in range(80)}
    # The low-quality texts and the credential are synthetic test data.
    low_quality = {
        n: generate_text(n, 120).upper().replace(" ", "!! ") for n in range(100, 140)
    }
    duplicates = {200: clean[1], 201: replace_words(clean[2], [60])}
    contaminated = {
        300: f"{generate_text(300, 60)} {replace_words(generate_text(999, 30), [7, 19])} {generate_text(301, 30)}"
    }
    with_secret = {400: f"{generate_text(400, 120)} password: made-up-for-the-test"}
    texts = {**clean, **low_quality, **duplicates, **contaminated, **with_secret}
    data_dir = _write_tables(
        spark,
        tmp_path / "in",
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in clean), 0)
            for doc_id in [*clean, *low_quality]
            if doc_id % 4
        ],
        benchmark=[(1, generate_text(999, 30))],
    )
    pieces = collect_rows(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")))

    expected = dict(texts)
    stage_changes = [
        *map(dict.fromkeys, (low_quality, duplicates, contaminated)),
        {400: f"{generate_text(400, 120)} [REDACTED]"},
    ]
    for (name, _), changes in zip(corpus_pipeline.STAGES, stage_changes):
        expected = {
            doc_id: text for doc_id, text in {**expected, **changes}.items() if text
        }
        actual = [
            tuple(row.values())
            for row in pq.read_table(tmp_path / "out" / name).to_pylist()
        ]
        assert sort_rows(actual) == sort_rows(
            (n, text, "en", "web", len(text)) for n, text in expected.items()
        ), name
    assert {piece["doc_id"]: piece["ids"] for piece in pieces} == {
        n: pack_ids([*word_tokenizer.encode(text, add_special_tokens=False).ids, 1])
        for n, text in expected.items()
    }
    assert_contiguous(pieces, 4096)


def test_stages_preserve_edge_case_rows_and_clashing_columns(spark, tmp_path):
    data_dir = _write_tables(spark, tmp_path)
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_ROWS).withColumn("n_chars", lit(None).cast("bigint"))
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    rows = collect_sorted_tuples(docs_df)
    assert [row[:3] for row in rows] == sort_rows(
        (*row, None) for row in set(EDGE_CASE_ROWS)
    )
    assert_columns_preserved(docs_df, rows)
    pieces = collect_rows(corpus_pipeline.pack_sequences(spark, docs_df, data_dir))
    assert sum(piece["piece"] == 0 for piece in pieces) == len(rows)


def test_empty_input_produces_no_pieces(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, _write_tables(spark, tmp_path))
        )
        == []
    )
