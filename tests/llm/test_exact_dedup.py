"""Test tree-merge deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farelake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    count_merge_rounds,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    with_clashing_columns,
)

ROWS = [
    *make_edge_case_documents(),
    (20, "ONE"),
    (21, "été"),
    (22, "ÉTÉ"),
    (None, "oNe"),
]
ROWS += [(100 + i, "a third of all rows") for i in range(11)]


def compute_expected_dedup(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        canonical_id = choose(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text).hexdigest()
        expected.update(
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        )
    return expected


@pytest.mark.parametrize(("partitions", "fan_in", "choose"), [(1, 4, min), (9, 2, max)])
def test_edge_case_groups_match_reference_for_any_tree_shape(
    spark, partitions, fan_in, choose
):
    docs_df = with_clashing_columns(create_documents_df(spark, ROWS, partitions))
    result_df = find_exact_duplicates(
        docs_df, keep_largest=choose is max, fan_in=fan_in
    )
    assert to_multiset(result_df) == compute_expected_dedup(ROWS, choose)


@pytest.mark.parametrize("compare_texts", [False, True])
def test_hash_collisions_do_not_merge_different_texts(spark, compare_texts):
    result_df = find_exact_duplicates(
        create_documents_df(spark, ROWS),
        compare_texts=compare_texts,
        digest=lambda text: F.length(text) % 2,
    )
    assert to_multiset(result_df) == compute_expected_dedup(ROWS, min)


@pytest.mark.parametrize("choose", [min, max])
def test_keeps_one_complete_row_per_duplicate_group(spark, choose):
    rows = [*ROWS, (30, "a tie"), (30, "A Tie")]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    deduped_df = drop_exact_duplicates(docs_df, keep_largest=choose is max)
    groups = {
        (canonical_id, digest)
        for _, canonical_id, *_, digest in compute_expected_dedup(rows, choose)
    }
    actual = to_multiset(deduped_df)
    assert deduped_df.columns == docs_df.columns and actual <= to_multiset(docs_df)
    assert Counter(row[0] for row in actual.elements()) == Counter(
        canonical_id for canonical_id, _ in groups
    )


def test_merge_rounds_use_sort_aggregate_without_python_udfs(spark):
    plan = get_physical_plan(
        find_exact_duplicates(create_documents_df(spark, ROWS, partitions=8), fan_in=2)
    )
    assert plan.count("SortAggregate") == 2 * 3
    assert (
        "Python" not in plan and "Arrow" not in plan and "SinglePartition" not in plan
    )


def test_count_merge_rounds_returns_minimum_tree_depth():
    assert [count_merge_rounds(num_runs, 4) for num_runs in (1, 4, 5, 16, 17)] == [
        1,
        1,
        2,
        2,
        3,
    ]
    with pytest.raises(ValueError):
        count_merge_rounds(8, 1)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
