from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from listingloom.llm.encoding import resolve_tokenizer_path
from listingloom.llm.jobs import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from listingloom.storage import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support.tables import read_table_rows


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return materialize(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return materialize(documents(spark, []))


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="session")
def sample_ids(
    sample_texts: dict[int, str], word_tokenizer: Tokenizer
) -> dict[int, list[int]]:
    """Return each sample document's token IDs from the tokenizers library, with the EOS ID appended."""
    encodings = word_tokenizer.encode_batch_fast(
        list(sample_texts.values()), add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(sample_texts, encodings)
    }
