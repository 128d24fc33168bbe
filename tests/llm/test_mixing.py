"""Test that sampling rates meet targets exactly, and copy counts meet them up to rounding."""

import math
import random
from collections import Counter, defaultdict

import pytest

from farelake.llm.mixing import fit_mix, allocate_budget
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    with_clashing_columns,
    split_words,
)

WEIGHTS = {"web": 2, "books": 5, "rare": 3, None: 1, "muted": 0}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = (
        ["web"] * 600
        + ["books"] * 220
        + ["rare"] * 10
        + [None] * 100
        + ["muted", "new"] * 5
    )
    return [
        (doc_id, "word " * int(rng.lognormvariate(3, 1.2)), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return fit_mix(create_documents_df(spark, rows), WEIGHTS)


@pytest.fixture(scope="module")
def by_source(mix):
    plan_by_source = defaultdict(list)
    for row in mix.plan().collect():
        plan_by_source[row.source].append(row)
    return plan_by_source


def test_allocate_budget_redistributes_excess_within_source_limits():
    limits = {"a": 10, "b": 33, "c": 500, "d": 500, "empty": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 2, "empty": 9}
    assert allocate_budget(100, weights, limits) == {
        "a": 10,
        "b": 33,
        "c": 19,
        "d": 38,
        "empty": 0,
    }
    assert allocate_budget(100, {"a": 1}, {"a": 30, "b": 500}) == {"a": 30, "b": 0}


def test_rates_meet_every_target(by_source):
    for docs in by_source.values():
        assert sum(doc.rate * doc.size for doc in docs) == pytest.approx(
            docs[0].target, abs=0.02
        )
    total_size = sum(doc.size for docs in by_source.values() for doc in docs)
    assert sum(docs[0].target for docs in by_source.values()) == pytest.approx(
        total_size
    )


@pytest.mark.parametrize("source", ["web", "books", None])
def test_uncapped_rates_are_exponential_in_document_size(by_source, source):
    slopes = [
        math.log(doc.rate) / doc.size
        for doc in by_source[source]
        if doc.size and doc.rate < 3
    ]
    assert slopes[0] != 0 and slopes == pytest.approx([slopes[0]] * len(slopes))


def test_copy_counts_round_rates_and_stay_within_half_a_document_of_target(by_source):
    for docs in by_source.values():
        assert all(
            math.floor(doc.rate) <= doc.copies <= math.ceil(doc.rate) <= 3
            for doc in docs
        )
        sampled_size = sum(doc.copies * doc.size for doc in docs)
        assert abs(sampled_size - docs[0].target) <= max(doc.size for doc in docs) / 2


def test_scarce_source_is_upsampled_to_cap_and_unweighted_sources_are_dropped(
    by_source,
):
    assert {doc.copies for doc in by_source["rare"] if doc.size} == {3}
    assert {
        doc.copies for doc in by_source["muted"] + by_source["new"] if doc.size
    } == {0}


def test_copy_counts_are_independent_of_partitioning(spark, rows, mix):
    repartitioned_mix = fit_mix(
        create_documents_df(spark, rows[::-1], partitions=7), WEIGHTS
    )
    assert to_multiset(repartitioned_mix.plan(), "doc_id", "copies") == to_multiset(
        mix.plan(), "doc_id", "copies"
    )


def test_edge_case_rows_are_replicated_as_planned_with_all_columns(spark):
    rows = [
        (*row, [None, "web"][i % 2]) for i, row in enumerate(make_edge_case_documents())
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*rows, (30, None, "rare")])
    )
    mix = fit_mix(docs_df, WEIGHTS)
    planned_copies = Counter()
    for doc in mix.plan().collect():
        planned_copies[doc.doc_id, doc.size] += doc.copies
        assert doc.size or doc.copies == 1
    mixed_df = mix.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == planned_copies
    )


def test_empty_input_returns_no_rows(spark):
    mix = fit_mix(create_documents_df(spark, []), WEIGHTS)
    assert (
        mix.plan().collect()
        == mix.apply(create_documents_df(spark, [])).collect()
        == []
    )
