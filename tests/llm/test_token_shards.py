from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salestrata.llm import simple8b
from salestrata.llm.support.texts import Texts
from salestrata.llm.support.tokenizer import worker_encoder
from salestrata.llm.token_shards import (
    TokenShard,
    read_token_shards,
    write_shard,
    write_token_shards,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

ANY_ID = st.one_of(
    st.integers(0, 3), st.integers(0, 60_000), st.integers(-(2**63), 2**63 - 1)
)
RUNS = st.lists(st.tuples(ANY_ID, st.sampled_from([1, 1, 3, 25, 130])), max_size=30)
TEXT_PARTS = [
    *" \n\t\r\x1c\x85  　'.,|>1aZsé漢🙂",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_PARTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@settings(deadline=None)
@given(RUNS, st.sampled_from([1, 7, 256]))
def test_simple8b_round_trips_from_any_block(runs, block_size):
    ids = np.array([value for value, count in runs for _ in range(count)], np.int64)
    words, offsets = simple8b.encode(ids, block_size)
    assert simple8b.decode(words).tolist() == ids.tolist()
    for block in range(len(offsets))[-3:]:
        assert (
            simple8b.decode(words[offsets[block] :]).tolist()
            == ids[block * block_size :].tolist()
        )


def test_simple8b_packs_maximum_ids_per_word():
    ids = np.array([0] * 120 + [1] * 60 + [4000] * 5 + [50_000] * 3 + [-100, 2**59])
    words, _ = simple8b.encode(ids, 1024)
    selectors = [simple8b.SLOTS.index(count) for count in (120, 60, 5, 3)]
    assert (words >> 60).tolist() == [
        *selectors,
        simple8b.ESCAPE_SELECTOR,
        simple8b.ESCAPE_SELECTOR,
        14,
    ]


@settings(deadline=None, max_examples=500)
@given(texts=TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(
    tokenizer, tokenizer_path, texts
):
    ids, offsets = worker_encoder(tokenizer_path).encode(
        Texts.of(pa.array(texts, pa.string()))
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_path):
    path = tokenizer_path.replace("byte_bpe_50k", "word_bpe_49k")
    text = "It's a  TEST, été."
    ids, _ = worker_encoder(path).encode(Texts.of(pa.array([text])))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_shards_round_trip_documents_in_id_order(
    spark, tmp_path, tokenizer, tokenizer_path
):
    rows = [
        (n * 37 % 101, generate_text(n, seed=n)) for n in range(101)
    ] + make_edge_case_rows()
    manifest_df = write_token_shards(
        make_documents_df(spark, rows), str(tmp_path), tokenizer_path
    )
    assert manifest_df.count() > 1

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    encoded = [[*tokenizer.encode(text or "").ids, 0] for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
    assert (
        read_token_shards(spark, str(tmp_path)).orderBy("start").collect() == expected
    )
    binary_rows = (
        read_token_shards(spark, str(tmp_path), as_bytes=True)
        .orderBy("start")
        .collect()
    )
    assert [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in binary_rows
    ] == encoded
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_documents_df(spark, rows), str(tmp_path), tokenizer_path
        )


def test_shard_supports_random_access_and_rejects_truncated_data():
    ids = np.arange(1000) * 61 % 50_000
    stream = pa.BufferOutputStream()
    batches = [
        (pa.array([1]), chunk, np.array([len(chunk)])) for chunk in np.split(ids, [333])
    ]
    assert write_shard(stream, batches, block_ids=64) == (2, 1000)
    content = stream.getvalue()
    shard = TokenShard(pa.BufferReader(content))
    for start, end in [(0, 1000), (63, 65), (640, 704), (999, 1000), (5, 5)]:
        assert shard.token_ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError):
        TokenShard(pa.BufferReader(content[:-8]))


def test_empty_input_writes_no_shards(spark, tmp_path, tokenizer_path):
    assert write_token_shards(
        make_documents_df(spark, []), str(tmp_path), tokenizer_path
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
