"""Test the fingerprint search against a brute-force comparison of every window and item."""

import re
from collections import Counter

import pytest

from farelake.llm.decontamination import (
    SimilarityConfig,
    find_benchmark_matches,
    drop_contaminated,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

# The benchmark items are synthetic.
SHORT = generate_text("short", 14) + " straße"
LONG = generate_text("long", 70)
CHORUS = "la di da di dum " * 6
BENCHMARK_ITEMS = [
    (1, SHORT),
    (2, LONG),
    (3, CHORUS),
    (4, "Who wrote it?"),
    (None, generate_text("unnamed", 20)),
]
EDGE_CASE_ITEMS = [(9, SHORT.upper()), (5, None), (6, ""), (7, "?!")]


def replace_words(text, *positions):
    return " ".join(
        "edited" if i in positions else word for i, word in enumerate(text.split())
    )


ROWS = make_edge_case_documents()[:-1] + [
    (100, f"{generate_text(100, 50)} {SHORT} {generate_text(101, 50)} {SHORT}"),
    (101, f'{generate_text(102, 9)} "{SHORT.upper()}!!"'),
    (102, f"{LONG.replace(' ', ', ')}\n{generate_text(103, 3000)} {SHORT}"),
    (
        103,
        f"{generate_text(104, 30)} {replace_words(LONG, 35)} {generate_text(105, 30)}",
    ),
    (
        104,
        f"{generate_text(106, 30)} {replace_words(LONG, 15, 35, 55)} {generate_text(107, 30)}",
    ),
    (105, " ".join(LONG.split()[:62])),
    (106, " ".join(LONG.split()[:30]) + " " + generate_text(108, 80)),
    (
        107,
        f"{generate_text(109, 20)} la di da di dum la di da di dum {generate_text(110, 20)}",
    ),
    (108, CHORUS * 3),
    (109, "so who wrote it then"),
    (109, "who wrote that"),
    (None, generate_text("unnamed", 20)),
    (110, SHORT),
    (110, SHORT),
]


def find_best_window(text, item):
    text, item = (
        re.findall(r"[^\W_]+", (raw_text or "").upper()) for raw_text in (text, item)
    )
    ngram_size = min(len(item), 5)
    text_ngrams, item_ngrams = (
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in (text, item)
    )
    item_counts = Counter(item_ngrams)
    similarities = []
    for start in range(max(len(text_ngrams) - len(item_ngrams), 0) + 1):
        window_counts = Counter(text_ngrams[start : start + len(item_ngrams)])
        similarities.append(
            (window_counts & item_counts).total()
            / (window_counts | item_counts).total()
        )
    return max(similarities), similarities.index(max(similarities))


@pytest.fixture(scope="module")
def expected():
    scored = (
        (row, item_id, *find_best_window(row[1], item))
        for row in ROWS
        for item_id, item in BENCHMARK_ITEMS
    )
    return {match for match in scored if match[2] >= 0.8}


@pytest.fixture(scope="module")
def benchmark(spark):
    items_df = create_documents_df(
        spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    ).withColumnRenamed("doc_id", "item_id")
    return items_df.withColumnRenamed("source", "words")


def test_finds_same_matches_as_brute_force(spark, benchmark, expected):
    matches_df = find_benchmark_matches(
        with_clashing_columns(create_documents_df(spark, ROWS)), benchmark
    )
    assert to_multiset(
        matches_df, "doc_id", "item_id", "similarity", "first_word"
    ) == Counter((row[0], *match) for row, *match in expected)
    assert {row[0] for row, *_ in expected} == {
        100,
        101,
        102,
        103,
        105,
        108,
        109,
        110,
        None,
    }
    assert "Python" not in get_physical_plan(
        matches_df
    ) and "Arrow" not in get_physical_plan(matches_df)


def test_drop_contaminated_preserves_clean_rows_and_all_columns(
    spark, benchmark, expected
):
    docs_df = with_clashing_columns(
        create_documents_df(spark, ROWS + make_edge_case_documents()[-1:])
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    contaminated_rows = {row for row, *_ in expected}
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df) == Counter(
        tuple(row) for row in docs_df.collect() if row[:2] not in contaminated_rows
    )


def test_index_finds_exactly_the_fingerprints_within_radius(spark, benchmark):
    docs_df = create_documents_df(
        spark, [(i, replace_words(LONG, i)) for i in range(70)]
    )
    item_df = benchmark.where("item_id = 2")
    all_matches = find_benchmark_matches(
        docs_df, item_df, SimilarityConfig(radius=63, blocks=64)
    ).collect()
    within_radius_df = find_benchmark_matches(
        docs_df, item_df, SimilarityConfig(radius=7, blocks=4)
    )
    assert len(all_matches) == 70
    assert to_multiset(within_radius_df) == Counter(
        tuple(row) for row in all_matches if row.distance <= 7
    )
    assert {7, 8} <= {row.distance for row in all_matches}


def test_item_repeated_throughout_long_document_matches_once(spark, benchmark):
    text = " ".join(f"{generate_text(seed, 30)} {SHORT}" for seed in range(2000))
    matches_df = find_benchmark_matches(
        create_documents_df(spark, [(1, text)]), benchmark.where("item_id = 1")
    )
    assert to_multiset(
        matches_df, "doc_id", "item_id", "similarity", "first_word"
    ) == Counter([(1, 1, 1.0, 30)])


def test_empty_inputs_return_no_matches(spark, benchmark):
    assert (
        find_benchmark_matches(
            create_documents_df(spark, []), benchmark.where("item_id = 1")
        ).collect()
        == []
    )
    assert drop_contaminated(
        create_documents_df(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)
