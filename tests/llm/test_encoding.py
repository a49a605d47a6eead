"""Test per-word encoding and prefix counts against the tokenizers library, on full texts and on every prefix."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, size
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from listingloom.llm.batches import iter_row_chunks
from listingloom.llm.encoding import Encoder, resolve_tokenizer_path
from listingloom.llm.jobs import COUNTING_TOKENIZER, token_counts
from listingloom.llm.prefix_counts import (
    PrefixCounter,
    longest_prefix_within,
    count_prefix_tokens,
    tokens_in_prefix,
    total_tokens,
)
from listingloom.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    pack_ids,
    generate_text,
    collect_sorted_tuples,
)

_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u180e\u200b\x00\x01",
    *"'.,!?#*<|>=-19٣½aZéΣİß漢😀\u0301",
    *"'re 've 'll 's 'r the ing ==== <|endoftext|> <|startoftext|> <|endof".split(),
]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=8),
    max_size=4,
)


@pytest.fixture(scope="module")
def counter(byte_tokenizer):
    return PrefixCounter(byte_tokenizer.to_str())


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def tokenizer_and_encoder(request):
    tokenizer = request.getfixturevalue(request.param)
    return tokenizer, Encoder(tokenizer.to_str())


def _encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _count_prefix_tokens(tokenizer, text):
    return [len(_encode(tokenizer, text[:end])) for end in range(len(text) + 1)]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(_TEXTS)
def test_cached_encoding_matches_library(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        pack_ids(_encode(tokenizer, text)) for text in texts
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(_TEXTS)
@example(
    [
        "we're  here\n\n\nnow <|endoftext|><|endoftext|>!",
        "=" * 150,
        "a\xa0 \n b",
        "understandably",
    ]
)
def test_prefix_counts_match_library(byte_tokenizer, counter, texts):
    assert counter(pa.array(texts, pa.string())).to_pylist() == [
        _count_prefix_tokens(byte_tokenizer, text) for text in texts
    ]


def test_encoding_matches_library_for_latin_characters(tokenizer_and_encoder):
    tokenizer, encoder = tokenizer_and_encoder
    texts = [f"{char} the{char}{char}s\n{char}é" for char in map(chr, range(0x320))]
    assert encoder(pa.array(texts)).to_pylist() == [
        pack_ids(_encode(tokenizer, text)) for text in texts
    ]


def test_added_token_is_not_split(byte_tokenizer):
    extended = Tokenizer.from_str(byte_tokenizer.to_str())
    extended.add_tokens(["loomish"])
    assert Encoder(extended.to_str())(pa.array(["a loomish"])).to_pylist() == [
        pack_ids(_encode(extended, "a loomish"))
    ]


def test_prefix_counts_match_library_on_sample_data(
    byte_tokenizer, counter, sample_texts
):
    texts = [text[:250] for text in list(sample_texts.values())[:25]]
    assert counter(pa.array(texts)).to_pylist() == [
        _count_prefix_tokens(byte_tokenizer, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    tokenizer = Tokenizer.from_str(byte_tokenizer.to_str())
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    text = "one,two.\nthree"
    assert Encoder(tokenizer.to_str())(pa.array([text])).to_pylist() == [
        pack_ids(_encode(tokenizer, text))
    ]


def test_prefix_counter_rejects_unsupported_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(word_tokenizer.to_str())


def test_cache_eviction_does_not_change_results():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or [word.upper().encode() for word in words],
        5_000,
    )
    text = generate_text(1, 500)
    for _ in range(2):
        assert cache.concatenated(pa.array([text])).to_pylist() == [
            text.upper().encode()
        ]
    assert len(set(cache_misses)) < len(cache_misses) < 2 * len(set(cache_misses))


def test_chunks_are_bounded_without_splitting_rows():
    texts = pa.array(["a" * 4, "b" * 4, "c" * 50, "", "d"])
    assert list(iter_row_chunks(texts, 10)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_token_budget_queries_use_precomputed_prefix_counts(spark, byte_tokenizer):
    text = "Understandably, internationalization 😀 costs tokens."
    counts = _count_prefix_tokens(byte_tokenizer, text)
    assert counts != sorted(counts)
    counts_df = count_prefix_tokens(
        documents(spark, [(1, text)]), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    queries_df = counts_df.withColumn("n", explode(lit(list(range(-1, 60)))))
    counts_col, n = col("prefix_tokens"), col("n")
    assert collect_sorted_tuples(
        queries_df.select(
            "n", tokens_in_prefix(counts_col, n), longest_prefix_within(counts_col, n)
        )
    ) == sort_rows(
        (
            n,
            counts[min(max(n, 0), len(text))],
            max((k for k, count in enumerate(counts) if count <= n), default=None),
        )
        for n in range(-1, 60)
    )


def test_prefix_counts_handle_edge_case_rows_and_empty_input(
    odd_docs, no_docs, byte_tokenizer
):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    counts_col = col("prefix_tokens")
    counts_df = count_prefix_tokens(odd_docs, path).select(
        "doc_id", "n_bytes", size(counts_col), total_tokens(counts_col)
    )
    assert collect_sorted_tuples(counts_df) == sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(text or "") + 1,
            len(_encode(byte_tokenizer, text)),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted_tuples(count_prefix_tokens(no_docs, path)) == []


def test_token_counts_on_sample_data(spark, sample_dir, sample_texts, byte_tokenizer):
    rows = collect_sorted_tuples(token_counts(spark, sample_dir))
    assert len(rows) == len(sample_texts)
    for doc_id, n_bytes, n_tokens, over_limit, max_prefix_length in rows:
        text = sample_texts[doc_id]
        assert (n_bytes, n_tokens) == (
            len(text.encode()),
            len(_encode(byte_tokenizer, text)),
        )
        assert over_limit == (n_tokens > 512) == (max_prefix_length < len(text))
