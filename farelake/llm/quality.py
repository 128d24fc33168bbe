"""Document quality classifier based on supervised subword embeddings.

Words, word bigrams and within-word character n-grams are hashed into a shared embedding table.
The mean embedding is passed through a linear layer and a softmax. The embeddings and the layer are
trained with stochastic gradient descent on a bounded sample of labelled documents. Scoring uses
the full text of each document and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    Words,
    flatten_strings,
    hash_strings,
    rolling_hashes,
    iter_text_blocks,
)
from farelake.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    bottom_k_sample,
    map_batches,
    stored,
    exclude_documents,
)

MIN_SCORE = 0.7
NGRAM_WIDTHS = (3, 4, 5)

# Hash shared by all repeated-word bigrams, so that repetition is detected for unseen words too.
_DOUBLED_WORD = 0
_BLOCK_BYTES = 2 << 20


class TrainingConfig(NamedTuple):
    """Training hyperparameters and sample limits.

    The sample has at most ``max_examples`` documents and may exceed ``max_bytes`` by one document.
    """

    max_examples: int = 4000
    max_bytes: int = 32 << 20
    buckets: int = 1 << 18
    dimensions: int = 16
    steps: int = 20_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one embedding per feature bucket and one output row per label."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        label_col: str = "quality",
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityModel":
        """Train on the 0/1 column ``label_col`` of ``labels_df``, joined to ``docs`` on ``doc_id``.

        Null labels, null ids and conflicting labels are dropped, and rows are deduplicated.
        Sampling is hash-based, so results are deterministic regardless of partitioning. If there
        are no labels, every text scores 0.5.
        """
        sample = _sample_labelled_docs(docs, labels_df, label_col, training)
        bags = [
            _build_feature_bag(text, training.buckets)
            for text in sample["text"].to_pylist()
        ]
        examples = [
            example
            for example in zip(bags, sample["label"].to_pylist())
            if len(example[0].shares)
        ]
        return cls(*_train_sgd(examples, training))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1 given its text.

        Null or empty text has no features and scores 0.5.
        """
        return self._scored(docs).drop(*DOCUMENT_KEY)

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows that score at least ``min_score``, preserving all columns.

        A model fitted without any training examples accepts every row.
        """
        if not self.embeddings.any():
            return docs
        rejected_df = (
            self._scored(docs).where(F.col("score") < min_score).select(DOCUMENT_KEY)
        )
        return exclude_documents(
            docs, stored(rejected_df.distinct(), "rejected-documents")
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        # Mean pooling and the output layer are both linear, so precompute each bucket's margin.
        bucket_margins = self.embeddings @ (self.output[1] - self.output[0])

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                text_margins = _Features(block["text"], len(bucket_margins)).averages(
                    bucket_margins
                )
                scores = _softmax(
                    np.stack([np.zeros_like(text_margins), text_margins])
                )[1]
                yield block.drop_columns("text").append_column(
                    "score", pa.array(scores)
                )

        schema = "doc_id long, doc_order long, doc_hash long, score double"
        return map_batches(select_keyed_texts(docs), score_batches, schema)


class _FeatureBag(NamedTuple):
    """A text's sparse feature vector: hash buckets and their relative frequencies."""

    buckets: np.ndarray
    shares: np.ndarray


class _Features:
    """Hashed features for a block of texts. Word features are computed once per distinct word."""

    def __init__(self, texts: pa.Array, num_buckets: int):
        words = Words.of(texts)
        vocab, self.places = words.vocabulary()
        self.texts = len(texts)
        self.text_of_word = np.repeat(np.arange(len(texts)), np.diff(words.offsets))

        word_hashes = hash_strings(vocab.cast(pa.binary()).to_pylist())
        subwords = [(np.arange(len(vocab)), word_hashes), *_character_ngrams(vocab)]
        self.word_of_piece, subword_hashes = map(np.concatenate, zip(*subwords))
        self.pieces = (subword_hashes % num_buckets).astype(np.int32)

        bigram_hashes = rolling_hashes(word_hashes[self.places], 2)
        is_repeated = self.places[1:] == self.places[:-1]
        bigram_hashes[is_repeated] = _DOUBLED_WORD
        in_same_text = self.text_of_word[1:] == self.text_of_word[:-1]
        self.text_of_pair = self.text_of_word[1:][in_same_text]
        self.pairs = (bigram_hashes[in_same_text] % num_buckets).astype(np.int32)

        # Count n-grams once per run of the same word, or they would outweigh the repeated bigrams.
        is_run_start = np.ones(len(self.places), bool)
        is_run_start[1:] = ~(is_repeated & in_same_text)
        self.places, self.text_of_word = (
            self.places[is_run_start],
            self.text_of_word[is_run_start],
        )

    def averages(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's features, or 0 if it has none."""
        counts = self._sums(None, None)
        return self._sums(
            bucket_values[self.pieces], bucket_values[self.pairs]
        ) / np.maximum(counts, 1)

    def _sums(
        self, subword_values: np.ndarray | None, bigram_values: np.ndarray | None
    ) -> np.ndarray:
        word_sums = np.bincount(self.word_of_piece, subword_values)[self.places]
        text_sums = np.bincount(self.text_of_word, word_sums, self.texts)
        return text_sums + np.bincount(self.text_of_pair, bigram_values, self.texts)


def _character_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and n-gram hashes for each width. Space padding marks word boundaries."""
    padded_words = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        flatten_strings(padded_words)[0].decode().encode("utf-32-le"), np.uint32
    )
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(padded_words).to_numpy()
    )
    for width in NGRAM_WIDTHS:
        hashes = rolling_hashes(code_points, width)
        in_same_word = word_indices[: len(hashes)] == word_indices[width - 1 :]
        yield word_indices[: len(hashes)][in_same_word], hashes[in_same_word]


def _build_feature_bag(text: str, num_buckets: int) -> _FeatureBag:
    features = _Features(pa.array([text]), num_buckets)
    subword_counts = np.bincount(features.places)[features.word_of_piece]
    unique_buckets, inverse_indices = np.unique(
        np.append(features.pieces, features.pairs), return_inverse=True
    )
    counts = np.bincount(
        inverse_indices, np.append(subword_counts, np.ones(len(features.pairs)))
    )
    return _FeatureBag(unique_buckets, (counts / counts.sum()).astype(np.float32))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


def _train_sgd(
    examples: Sequence[tuple[_FeatureBag, int]], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with single-example SGD, decaying the learning rate linearly to zero.

    Embeddings are zero-initialised so that unseen features carry no signal. Their updates are
    divided by the example's squared norm; otherwise long texts, whose feature weights are small,
    would barely update them.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    output_weights = rng.normal(
        0, training.dimensions**-0.5, (2, training.dimensions)
    ).astype(np.float32)
    for step in range(training.steps if examples else 0):
        (buckets, frequencies), label = examples[rng.integers(len(examples))]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        errors = _softmax(output_weights @ mean_embedding)
        errors[label] -= 1
        errors *= training.learning_rate * (1 - step / training.steps)
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), errors @ output_weights
        )
        output_weights -= np.outer(
            errors, mean_embedding / (1 + mean_embedding @ mean_embedding)
        )
    return embeddings, output_weights


def _sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, label_col: str, training: TrainingConfig
) -> pa.Table:
    """Sample labelled documents using ids and sizes, then fetch text only for the sampled rows."""
    valid_labels_df = (
        labels_df.select(
            F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
        )
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
    )
    texts_df = select_keyed_texts(docs)
    sample_hash = F.xxhash64(*DOCUMENT_KEY)
    sizes_df = texts_df.select(
        "doc_id", *DOCUMENT_KEY, F.octet_length("text").alias("bytes")
    )
    num_labelled = valid_labels_df.join(
        texts_df.select("doc_id").distinct(), "doc_id"
    ).count()
    candidates_df = sizes_df.distinct().join(valid_labels_df, "doc_id")
    sampled_keys_df = bottom_k_sample(
        candidates_df, sample_hash, training.max_examples, num_labelled
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy(F.lit(0)).orderBy(sample_hash)
    ) - F.col("bytes")
    sampled_keys_df = sampled_keys_df.select(
        *DOCUMENT_KEY, "label", preceding_bytes.alias("before")
    )
    sampled_keys_df = F.broadcast(
        sampled_keys_df.where(F.col("before") <= training.max_bytes)
    )
    sample_df = (
        texts_df.join(sampled_keys_df, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, "text", "label")
        .distinct()
    )
    return sample_df.toArrow().sort_by([(key, "ascending") for key in DOCUMENT_KEY])
