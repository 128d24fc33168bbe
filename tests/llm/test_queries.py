"""Test the report queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farelake.llm import queries
from farelake.llm.corpus import stored
from farelake.sources.tables import read_table
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_near_dedup import (
    find_pairs_within_radius,
    find_connected_components,
    simhash,
)
from tests.llm.test_pii import find_reference_matches
from tests.llm.test_token_shards import get_tokenizer_path


@pytest.fixture(scope="module")
def texts(spark, small_tables):
    return dict(
        sorted(
            read_table(spark, small_tables, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_copies", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, small_tables, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_tables}/documents.parquet").create_view("documents")
        assert to_multiset(query(spark, small_tables)) == Counter(
            conn.sql(sql).fetchall()
        )


def test_byte_substring_dedup_removes_previously_seen_windows(
    spark, small_tables, texts
):
    seen, expected = set(), Counter()
    for doc_id, text in texts.items():
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if (window := data[start : start + 100]) in seen:
                removed_mask[start : start + 100] = True
            seen.add(window)
        digest = hashlib.sha256(
            np.frombuffer(data, np.uint8)[~removed_mask]
        ).hexdigest()
        expected[
            doc_id,
            len(data),
            removed_mask.sum(),
            (np.diff(removed_mask, prepend=0) > 0).sum(),
            digest,
        ] += 1
    assert to_multiset(queries.byte_substring_dedup(spark, small_tables)) == expected


def test_token_checksums_match_direct_tokenization(spark, small_tables, texts):
    start = 0
    expected = Counter()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in texts.items():
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"
        )
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert to_multiset(queries.token_round_trip(spark, small_tables)) == expected


def test_pii_spans_include_all_pattern_matches_and_ignore_plain_prose(
    spark, small_tables, texts
):
    for row in queries.pii_spans(spark, small_tables).collect():
        text = texts[row.doc_id]
        pattern_spans = [
            ":".join(map(str, s))
            for s in sorted(find_reference_matches(text), key=lambda s: s[1])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(pattern_spans)
        assert set(pattern_spans) <= set(row.spans.split(","))
        assert not row.spans or any(character.isdigit() for character in text)


def test_predicts_quality_of_held_out_documents(spark, medium_tables):
    scores_df = queries.quality_scores(spark, medium_tables)
    held_out_rows = (
        scores_df.where("held_out")
        .join(read_table(spark, medium_tables, "labels"), "doc_id")
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in held_out_rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if row.quality == label
                ]
            )
            > 0.9
        )


def test_source_mix_preserves_corpus_size_and_shards_are_balanced(
    spark, small_tables, texts
):
    mix = queries.source_mix(spark, small_tables).collect()
    assert {row.doc_id: row.size for row in mix} == {
        i: len(split_words(t)) for i, t in texts.items()
    }
    total_words = sum(row.size for row in mix)
    assert sum({row.source: row.target for row in mix}.values()) == pytest.approx(
        total_words
    )
    assert sum(row.taken for row in mix) == pytest.approx(total_words, rel=0.05)

    assignments = queries.shard_assignments(spark, small_tables).collect()
    assert set(Counter(row.shard for row in assignments).values()) <= {
        len(texts) // 16,
        len(texts) // 16 + 1,
    }
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )


def test_each_stage_transforms_previous_stage_output(spark, small_tables, texts):
    docs, ids_by_stage = read_table(spark, small_tables, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, small_tables), name)
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    labels = read_table(spark, small_tables, "labels").collect()
    assert (
        np.mean(
            [(row.doc_id in ids_by_stage["quality"]) == row.quality for row in labels]
        )
        > 0.95
    )
    accepted_ids = sorted(ids_by_stage["quality"])
    components = find_connected_components(
        find_pairs_within_radius([simhash(texts[doc_id]) for doc_id in accepted_ids], 4)
    )
    assert ids_by_stage["near_dedup"] == Counter(
        accepted_ids[min(component)] for component in components
    )
    benchmark_items = [
        row.text for row in read_table(spark, small_tables, "benchmark").collect()
    ]
    contaminated_ids = {
        doc_id
        for doc_id in ids_by_stage["near_dedup"]
        if any(item in texts[doc_id] for item in benchmark_items)
    }
    assert (
        contaminated_ids
        and set(ids_by_stage["near_dedup"] - ids_by_stage["decontamination"])
        == contaminated_ids
    )
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
        and max(ids_by_stage["mixing"].values()) == 3
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and docs.columns == [
        *columns,
        "shard",
        "slot",
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    docs = with_clashing_columns(create_documents_df(spark, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = docs.where("doc_id = 7").select(
        F.col("doc_id").alias("item_id"), "text"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    corpus_df = corpus_pipeline.run(spark, str(tmp_path))
    assert corpus_df.columns == [*docs.columns, "shard", "slot"]
    assert set(to_multiset(corpus_df.drop("shard", "slot"))) <= set(to_multiset(docs))
    id_counts = Counter(row.doc_id for row in corpus_df.collect())
    assert id_counts == Counter(
        [-(2**63), 1, 4, 5, 8, 8, 13, 14, 15, None, None] if rows else []
    )
