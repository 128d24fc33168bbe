"""Test that the quality classifier separates unseen prose from low-quality documents by text alone."""

import random

import pyarrow as pa
import pytest

from farelake.llm.quality import MIN_SCORE, QualityModel, TrainingConfig
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

SHORT_TRAINING = TrainingConfig(steps=3000)
TRAIN_SIZE = 240


def generate_low_quality_text(doc_id):
    """Generate deliberately corrupted prose to use as a negative example."""
    words = generate_text(doc_id, 60).split()
    uppercase_text = "!! ".join(words).upper()
    repetitive_text = f"{words[0]}{doc_id} " * 60
    return random.Random(doc_id).choice(
        [uppercase_text, repetitive_text, " | ".join(words)]
    )


ROWS = [
    (
        doc_id,
        generate_text(doc_id, 60) if doc_id % 3 else generate_low_quality_text(doc_id),
    )
    for doc_id in range(360)
]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(TRAIN_SIZE)]


def create_labels_df(spark, labels):
    columns = (pa.array([label[i] for label in labels], pa.int64()) for i in (0, 1))
    return spark.createDataFrame(pa.table(list(columns), ["doc_id", "quality"]))


@pytest.fixture(scope="module")
def model(spark):
    return QualityModel.fit(
        create_documents_df(spark, ROWS),
        create_labels_df(spark, LABELS),
        training=SHORT_TRAINING,
    )


def test_classifies_held_out_documents_correctly(spark, model):
    scores = dict(model.score(create_documents_df(spark, ROWS[TRAIN_SIZE:])).collect())
    assert all(
        (score >= MIN_SCORE) == (doc_id % 3 > 0) for doc_id, score in scores.items()
    )


def test_fit_is_unaffected_by_invalid_labels_duplicates_and_partitioning(spark, model):
    edge_case_labels = [
        *LABELS[:50],
        (None, 1),
        (300, None),
        (301, 0),
        (301, 1),
        (9999, 0),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, ROWS[::-1] + ROWS[:50] + [(None, "x")], partitions=7)
    )
    retrained_model = QualityModel.fit(
        docs,
        create_labels_df(spark, LABELS + edge_case_labels),
        training=SHORT_TRAINING,
    )
    assert (retrained_model.embeddings == model.embeddings).all()


@pytest.mark.parametrize("bound", [{"max_examples": 5}, {"max_bytes": 2000}])
def test_training_sample_respects_size_limits(spark, model, bound):
    config = TrainingConfig(steps=100, **bound)
    limited_model = QualityModel.fit(
        create_documents_df(spark, ROWS),
        create_labels_df(spark, LABELS),
        training=config,
    )
    assert (
        0
        < limited_model.embeddings.any(axis=1).sum()
        < model.embeddings.any(axis=1).sum() / 4
    )


def test_scores_long_text_without_truncation(spark, model):
    prose = generate_text("start", 3000)
    scores = dict(
        model.score(
            create_documents_df(spark, [(1, prose), (2, prose + " AN!!" * 60_000)])
        ).collect()
    )
    assert scores[2] < MIN_SCORE < scores[1]


def test_scores_and_filters_edge_case_rows_preserving_columns(spark, model):
    docs = with_clashing_columns(
        create_documents_df(
            spark, make_edge_case_documents() + [(6, generate_low_quality_text(6))]
        )
    )
    scores = model.score(docs).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [0.5] * 3

    accepted_df = model.accepted(docs)
    assert accepted_df.columns == docs.columns and to_multiset(
        accepted_df
    ) <= to_multiset(docs)
    assert to_multiset(accepted_df, "doc_id") == to_multiset(
        model.score(docs).where(f"score >= {MIN_SCORE}"), "doc_id"
    )


def test_untrained_model_accepts_all_and_empty_input_returns_no_rows(spark, model):
    docs = create_documents_df(spark, ROWS[:9])
    untrained_model = QualityModel.fit(docs, create_labels_df(spark, []))
    assert {row.score for row in untrained_model.score(docs).collect()} == {0.5}
    assert to_multiset(untrained_model.accepted(docs)) == to_multiset(docs)
    assert model.accepted(create_documents_df(spark, [])).collect() == []
