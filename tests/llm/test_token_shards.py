"""Test token shard reads and searches against the ids from tokenizing each full text directly."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from farelake.llm.token_shards import TokenShards, write_token_shards
from farelake.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    with_clashing_columns,
)

END_TOKEN_ID = 1
ROWS = make_edge_case_documents() + [
    (30, "It's 12.5% <|endoftext|>they'LL x<|startoftext|> <|ENDOFTEXT|>"),
    (32, "a ` alone, `quoted` and `` twice"),
    (31, "é ́e ΟΔΟΣ Σ İi no break\x85next\x1c中文  "),
]


def get_tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(
    scope="module", params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def written(request, spark, tmp_path_factory):
    """Write token shards and return their path with the expected (doc_id, token ids) pairs."""
    (filename, word_by_word), path = (
        request.param,
        tmp_path_factory.mktemp("tokens") / "shards",
    )
    docs = with_clashing_columns(create_documents_df(spark, ROWS))
    write_token_shards(
        docs,
        str(path),
        get_tokenizer_path(filename),
        END_TOKEN_ID,
        word_by_word,
        shard_tokens=900,
    )
    encode = Tokenizer.from_file(get_tokenizer_path(filename)).encode
    sorted_rows = select_keyed_texts(docs).orderBy(DOCUMENT_KEY).collect()
    return path, [
        (r.doc_id, encode(r.text, add_special_tokens=False).ids + [END_TOKEN_ID])
        for r in sorted_rows
    ]


def test_documents_round_trip_in_order_with_one_file_per_shard(spark, written):
    path, expected = written
    rows = TokenShards(spark, str(path)).documents().orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        np.cumsum([len(ids) for _, ids in expected])
    )
    assert (
        len(list(path.glob("*.zstd.parquet")))
        == spark.read.parquet(str(path)).count()
        > 3
    )


def test_lookups_counts_and_occurrences_match_raw_token_ids(spark, written):
    path, expected = written
    shards = TokenShards(spark, str(path))
    stream = [
        (token, doc_id, offset)
        for doc_id, ids in expected
        for offset, token in enumerate(ids)
    ]
    counts = Counter(token for token, _, _ in stream)
    top_token = counts.most_common(1)[0][0]

    positions = [0, 899, 900, 5000, len(stream) - 1]
    tokens_df = shards.tokens_at([-1, *positions, len(stream)])
    assert dict(tokens_df.collect()) == {
        position: stream[position][0] for position in positions
    }
    query_tokens = [END_TOKEN_ID, top_token, 40_000, 10**9]
    assert dict(shards.counts(query_tokens).collect()) == {
        token: counts[token] for token in query_tokens
    }
    assert to_multiset(shards.occurrences(top_token)) == Counter(
        (position, *location)
        for position, (token, *location) in enumerate(stream)
        if token == top_token
    )


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 3000]),
    st.integers(1, 18),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_numpy(length, bits, seed):
    ids = np.random.default_rng(seed).integers(2**bits, size=length).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [0, 2**bits, *ids[:2].tolist()]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert (
            matrix.count(token, seed, 2 * seed + 500)
            == (ids[seed : 2 * seed + 500] == token).sum()
        )


def test_empty_input_returns_no_rows_and_existing_path_raises(spark, tmp_path):
    path = str(tmp_path / "shards")
    assert (
        write_token_shards(
            create_documents_df(spark, []), path, get_tokenizer_path(), END_TOKEN_ID
        )
        .documents()
        .isEmpty()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_shards(
            create_documents_df(spark, ROWS), path, get_tokenizer_path(), END_TOKEN_ID
        )
