"""Test word- and byte-level substring deduplication against a brute-force index of all windows."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm import stretches
from farelake.llm.arrays import Words, rolling_hashes
from farelake.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from farelake.llm.repeats import Exchange
from farelake.llm.substring_dedup import (
    ReferenceBlock,
    find_duplicate_spans,
    remove_repeated_passages,
)
from farelake.llm.suffix_dedup import (
    front_encode,
    merge_front_coded_runs,
    remove_repeated_bytes,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

# Force tiny blocks, two intermediate shuffle stages and a low threshold for frequent seeds.
MULTI_STAGE_EXCHANGE = Exchange(block_bytes=4000, fan_out=3, frequent_from=4)


def generate_binary_texts(separator):
    """Generate texts over a two-symbol alphabet, so that windows repeat and overlap heavily."""
    rng = random.Random(5)
    return [
        (doc_id, separator.join(rng.choices("ab", k=rng.randrange(400))))
        for doc_id in range(90)
    ]


def generate_spliced_texts():
    """Generate texts by concatenating roughly window-sized slices of one source text."""
    rng = random.Random(6)
    words = generate_text("source", 3000).split()
    slices = [
        words[(start := rng.randrange(2900)) : start + rng.randrange(60)]
        for _ in range(150)
    ]
    return [
        (500 - start, " ".join(sum(slices[start : start + 3], [])))
        for start in range(0, 150, 3)
    ]


def build_expected_row(doc_id, symbols, repeated_starts, window):
    removed_mask = np.zeros(len(symbols), bool)
    for start in repeated_starts:
        removed_mask[start : start + window] = True
    runs = (
        list(run)
        for is_removed, run in groupby(
            range(len(removed_mask)), removed_mask.__getitem__
        )
        if is_removed
    )
    spans = tuple((run[0], run[-1] + 1) for run in runs)
    kept_symbols = tuple(
        symbol for symbol, is_removed in zip(symbols, removed_mask) if not is_removed
    )
    return doc_id, len(symbols), int(removed_mask.sum()), spans, kept_symbols


def sliding_windows(symbols, window):
    return [
        symbols[start : start + window] for start in range(len(symbols) - window + 1)
    ]


@pytest.mark.parametrize(
    ("rows", "window", "exchange"),
    [
        (make_edge_case_documents() + generate_spliced_texts(), 35, Exchange()),
        (
            make_edge_case_documents()[:-1]
            + generate_spliced_texts()
            + generate_binary_texts(" "),
            16,
            MULTI_STAGE_EXCHANGE,
        ),
        (generate_spliced_texts(), 1, Exchange()),
        ([(1, "too short"), (2, None)], 35, Exchange()),
        ([], 35, Exchange()),
    ],
)
def test_removes_all_occurrences_of_repeated_passages(spark, rows, window, exchange):
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    ngram_counts = Counter(
        ngram for _, words in tokenized_docs for ngram in sliding_windows(words, window)
    )
    expected = Counter()
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i, ngram in enumerate(sliding_windows(words, window))
            if ngram_counts[ngram] > 1
        ]
        expected[build_expected_row(doc_id, words, starts, window)] += 1

    deduplicated_df = remove_repeated_passages(
        with_clashing_columns(create_documents_df(spark, rows)), window, exchange
    )
    assert expected == Counter(
        (
            *row[:3],
            tuple(map(tuple, row.spans)),
            tuple(filter(None, row.kept_text.split(" "))),
        )
        for row in deduplicated_df.collect()
    )


@pytest.mark.parametrize(
    ("rows", "window", "exchange"),
    [
        (make_edge_case_documents() + generate_spliced_texts(), 100, Exchange()),
        (
            make_edge_case_documents()[:-1]
            + generate_spliced_texts()
            + generate_binary_texts("") * 2,
            16,
            MULTI_STAGE_EXCHANGE,
        ),
        (generate_spliced_texts(), 1, Exchange()),
        ([(1, "too short"), (2, None)], 100, Exchange()),
        ([], 100, Exchange()),
    ],
)
def test_removes_repeated_bytes_after_first_occurrence(spark, rows, window, exchange):
    docs = with_clashing_columns(create_documents_df(spark, rows))
    first_seen = {}
    expected = Counter()
    for doc_id, text, *key in select_keyed_texts(docs).orderBy(DOCUMENT_KEY).collect():
        indexed_windows = enumerate(sliding_windows(text.encode(), window))
        starts = [
            i
            for i, data in indexed_windows
            if first_seen.setdefault(data, (key, i)) != (key, i)
        ]
        expected[build_expected_row(doc_id, text.encode(), starts, window)] += 1

    assert expected == Counter(
        (*row[:3], tuple(map(tuple, row.spans)), tuple(row.kept_bytes))
        for row in remove_repeated_bytes(docs, window, exchange).collect()
    )


def test_null_doc_id_sorts_last(spark):
    text = generate_text("twice", 40)
    deduplicated_df = remove_repeated_bytes(
        create_documents_df(spark, [(None, text), (2**63 - 1, text)])
    )
    assert {row.doc_id: bool(row.n_removed) for row in deduplicated_df.collect()} == {
        None: True,
        2**63 - 1: False,
    }


def test_finds_duplicate_window_split_by_greedy_parse():
    # The first text is factored as "a b c", "d e", both of which are shorter than the window.
    block = ReferenceBlock(Words.of(pa.array(["a b c d e", "a b c x", "b c d e"])))
    assert sorted(zip(*find_duplicate_spans(block, 4))) == [(1, 5), (11, 15)]


@given(
    st.lists(
        st.lists(st.text("a\0b", max_size=6).map(str.encode)), min_size=1, max_size=9
    )
)
def test_loser_tree_merge_returns_sorted_strings_and_lcp_lengths(runs):
    strings, lcp_lengths, suffixes, offsets = [], [], [], [0]
    for run in map(sorted, runs):
        run_lcp_lengths, run_suffixes = front_encode(run)
        strings, lcp_lengths, suffixes = (
            strings + run,
            lcp_lengths + run_lcp_lengths.tolist(),
            suffixes + run_suffixes,
        )
        offsets.append(len(strings))
    merged = list(merge_front_coded_runs(lcp_lengths, suffixes, offsets))
    expected = sorted(strings)
    assert (
        [string for _, _, string in merged]
        == [strings[row] for row, _, _ in merged]
        == expected
    )
    prefixes = map(os.path.commonprefix, zip([b"", *expected], expected))
    assert [lcp_length for _, lcp_length, _ in merged] == list(map(len, prefixes))


@pytest.mark.parametrize("level", [stretches.FREQUENT, stretches.VERY_FREQUENT])
def test_marking_boilerplate_seeds_as_frequent_prevents_bucket_skew(level):
    line = generate_text("line", 24)
    texts = [
        f"{generate_text(-doc_id, 20)} {line} {generate_text(f'{doc_id}', 20)}"
        for doc_id in range(3000)
    ]
    block = pa.record_batch(
        {"doc_order": range(3000), "doc_hash": range(3000), "text": texts}
    )
    words = Words.of(block["text"])
    frequency_levels = np.zeros(1 << 16, np.uint8)

    def get_max_bucket_size():
        symbols = stretches.SymbolSequence(words.hashes(), words.offsets, words.phrases)
        segments = stretches.extract_segments(
            block, symbols, stretches.RoutingConfig(35, 200, frequency_levels, False)
        )
        return np.bincount(segments["bucket"].to_numpy()).max()

    assert get_max_bucket_size() > 1000
    frequency_levels[
        rolling_hashes(Words.of(pa.array([line])).hashes(), 8) % len(frequency_levels)
    ] = level
    assert get_max_bucket_size() < 300
