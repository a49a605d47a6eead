import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingloom.llm.addressable_codes import CodeReader, find_optimal_widths, encode
from listingloom.llm.encoding import resolve_tokenizer_path
from listingloom.llm.jobs import TRAINING_TOKENIZER, token_stream
from listingloom.llm.token_files import read_token_files, tokens_at, write_token_files
from listingloom.storage import Folder
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, pack_ids, collect_sorted_tuples


def _make_skewed_token_ids(seed, count, bits):
    rng = np.random.default_rng(seed)
    return (rng.integers(0, 2**bits, count) >> rng.integers(0, bits, count)).astype(
        np.uint32
    )


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.integers(0, 99),
    st.sampled_from([0, 1, 7, 511, 512, 513, 1500]),
    st.integers(1, 32),
)
def test_codes_round_trip_with_single_value_and_bulk_reads(seed, count, bits):
    values = _make_skewed_token_ids(seed, count, bits)
    content = b"junk" + encode(values)
    reader = CodeReader(lambda size, offset: content[offset : offset + size], 4)
    assert list(reader) == reader.values().tolist() == values.tolist()


def test_random_access_uses_few_small_reads_and_skewed_values_compress():
    values = _make_skewed_token_ids(0, 200_000, 16)
    read_sizes = []
    content = encode(values)
    reader = CodeReader(
        lambda size, offset: read_sizes.append(size) or content[offset : offset + size]
    )
    read_sizes.clear()
    assert reader[int(values.argmax())] == values.max()
    assert len(find_optimal_widths(values)) > 1
    assert (
        len(read_sizes) <= 3 * len(find_optimal_widths(values))
        and max(read_sizes) <= 64
    )
    nibble_count = sum(max(1, -(-value.bit_length() // 4)) for value in values.tolist())
    assert 8 * len(content) < 5 * nibble_count < 16 * len(values)


def test_edge_case_rows_round_trip_in_id_order_with_random_token_access(
    spark, tmp_path, odd_docs, word_tokenizer, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folder = Folder(spark, tmp_path / "with space")
    write_token_files(
        odd_docs,
        folder,
        resolve_tokenizer_path(TRAINING_TOKENIZER),
        end_id=1,
        segment_bytes=300,
    )
    stored_rows = sorted(
        collect_sorted_tuples(read_token_files(folder)), key=lambda row: row[1]
    )

    assert sort_rows((doc_id, ids) for doc_id, _, ids in stored_rows) == sort_rows(
        (
            doc_id,
            pack_ids(
                [*word_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            ),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row[0] for row in stored_rows] == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
    ]
    assert [row[1] for row in stored_rows] == [
        0,
        *accumulate(len(row[2]) // 4 for row in stored_rows[:-1]),
    ]
    assert (
        sum(name.endswith(".dac") for name in folder.names())
        == len(folder.names()) - 1
        > 1
    )

    stream = np.frombuffer(b"".join(row[2] for row in stored_rows), "<u4").tolist()
    valid_positions = {
        *range(0, len(stream), 97),
        *(row[1] for row in stored_rows),
        len(stream) - 1,
    }
    positions_df = spark.createDataFrame(
        [(position,) for position in [*valid_positions, 0, -1, len(stream), None]],
        "position bigint",
    )
    assert collect_sorted_tuples(tokens_at(folder, positions_df)) == sort_rows(
        (position, stream[position]) for position in valid_positions
    )


def test_empty_input_round_trips(spark, tmp_path, no_docs):
    folder = Folder(spark, tmp_path / "tokens")
    write_token_files(
        no_docs, folder, resolve_tokenizer_path(TRAINING_TOKENIZER), end_id=1
    )
    assert collect_sorted_tuples(read_token_files(folder)) == []


def test_sample_token_stream_is_read_from_token_files(
    spark, tmp_path, sample_dir, sample_ids
):
    stream_df = token_stream(spark, sample_dir, str(tmp_path))
    sorted_docs = sorted(sample_ids.items())
    start_offsets = accumulate((len(ids) for _, ids in sorted_docs), initial=0)
    assert collect_sorted_tuples(stream_df) == sort_rows(
        (doc_id, start, len(ids), zlib.crc32(pack_ids(ids)))
        for (doc_id, ids), start in zip(sorted_docs, start_offsets)
    )

    # Simulate a corrupt segment header.
    segment_path = min((tmp_path / "tokens").glob("*.dac"))
    segment_path.write_bytes(b"????" + segment_path.read_bytes()[4:])
    with pytest.raises(Exception, match="No segment of token ids"):
        collect_sorted_tuples(read_token_files(Folder(spark, tmp_path / "tokens")))
