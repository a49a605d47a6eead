"""Jobs that run each corpus operator on a full table with production settings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, crc32, lit, sha2, size

from listingloom.llm.decontamination import build_contamination_report
from listingloom.llm.encoding import count_token_ids, resolve_tokenizer_path
from listingloom.llm.fingerprints import fingerprint_documents
from listingloom.llm.identifiers import KINDS
from listingloom.llm.jaccard_join import SimilarityConfig, find_similarity_components
from listingloom.llm.packing import pack_pieces, split_into_token_pieces
from listingloom.llm.personal_data import DISCOVERED_PREFIX, with_personal_data
from listingloom.llm.prefix_counts import (
    longest_prefix_within,
    count_prefix_tokens,
    total_tokens,
)
from listingloom.llm.quality import MIN_SCORE, score_documents, train_quality_model
from listingloom.llm.secret_scan import BASE_RULES, DEFAULT_RULES, with_secrets
from listingloom.llm.spans import filter_spans_by_kind, format_spans
from listingloom.llm.tables import read_corpus_table
from listingloom.llm.token_files import read_token_files, write_token_files
from listingloom.llm.url_filter import UrlRule, classify_urls
from listingloom.sources.tables import read_table
from listingloom.storage import output_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
END_ID = 1
SEQUENCE_TOKENS = 4096
CLOSE_COPIES = SimilarityConfig(words=3, percent=90)
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and report how many code points fit within the 512-token limit."""
    counts_df = count_prefix_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    prefix_counts = col("prefix_tokens")
    return counts_df.select(
        "doc_id",
        "n_bytes",
        total_tokens(prefix_counts).alias("n_tokens"),
        (total_tokens(prefix_counts) > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within(prefix_counts, TOKEN_LIMIT).alias("chars_within_limit"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a locality-sensitive fingerprint for each document."""
    return fingerprint_documents(_read_documents(spark, data_dir))


def token_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token IDs to random-access files, then read them back and summarize each document."""
    tokens_dir = output_folder(spark, out_dir) / "tokens"
    write_token_files(
        _read_documents(spark, data_dir),
        tokens_dir,
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    tokenized_docs = read_token_files(tokens_dir)
    return tokenized_docs.select(
        "doc_id",
        "start",
        count_token_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing for word substitutions."""
    return build_contamination_report(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def close_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 90% Jaccard threshold on three-word shingles."""
    return find_similarity_components(_read_documents(spark, data_dir), CLOSE_COPIES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a 25% holdout and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the secrets in each document. Given a ledger from a previous run, only new texts are scanned."""
    kinds = lit([rule.kind for rule in DEFAULT_RULES])
    return _build_span_report(
        with_secrets(_read_documents(spark, data_dir), ledger_dir, name="spans"),
        [rule.kind for rule in BASE_RULES],
        lambda span: (span["start"], array_position(kinds, span["kind"])),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its similarity to rule-matched URLs."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens and return the pieces with token ID checksums."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    pieces = split_into_token_pieces(
        _read_documents(spark, data_dir), tokenizer_path, END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, whether validated by format or inferred from context."""
    kinds = lit([*KINDS, *(DISCOVERED_PREFIX + kind for kind in KINDS)])
    return _build_span_report(
        with_personal_data(_read_documents(spark, data_dir), name="spans"),
        KINDS,
        lambda span: (array_position(kinds, span["kind"]), span["start"]),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _build_span_report(
    docs: DataFrame,
    base_kinds: Sequence[str],
    sort_key: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return each document's span count per base kind, a SHA-256 digest of those spans, and all spans as text."""
    spans = col("spans")
    return docs.select(
        "doc_id",
        *[
            size(filter_spans_by_kind(spans, [kind])).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(
            format_spans(filter_spans_by_kind(spans, base_kinds), sort_key), 256
        ).alias("base_sha256"),
        format_spans(spans, sort_key).alias("spans"),
    )
