"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Null text is treated
as empty, IDs may be null or duplicated, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from listingloom.llm.decontamination import drop_contaminated
from listingloom.llm.encoding import resolve_tokenizer_path
from listingloom.llm.jaccard_join import NEAR_DUPLICATES, deduplicate_by_component
from listingloom.llm.jobs import END_ID, SEQUENCE_TOKENS, TRAINING_TOKENIZER
from listingloom.llm.packing import pack_pieces, split_into_token_pieces
from listingloom.llm.quality import filter_by_quality_score, train_quality_model
from listingloom.llm.secret_scan import redact_secrets
from listingloom.llm.tables import read_corpus_table, make_temp_column_name
from listingloom.sinks.tables import replace_table
from listingloom.storage import Folder, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Keep all rows if it is empty."""
    return filter_by_quality_score(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Exact duplicates also form a cluster. Documents with no words are never clustered and are always kept.
    """
    return deduplicate_by_component(docs, NEAR_DUPLICATES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Keep all rows if it is empty."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` where the text changed. No rows are dropped."""
    original_text_col = make_temp_column_name()
    redacted = redact_secrets(docs.withColumn(original_text_col, col("text")))
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence of up to 4,096 tokens."""
    pieces = split_into_token_pieces(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    If ``out_dir`` is set, outputs are saved there by stage name; otherwise they are deleted when the application exits.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            replace_table(result, Folder(spark, out_dir) / name)
            if out_dir
            else materialize(result)
        )
    return docs
