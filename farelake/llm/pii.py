"""Detect and mask PII using regex patterns and a semi-Markov conditional random field (CRF).

Patterns detect plain email addresses, IP addresses, card numbers and international phone numbers.
The CRF covers what they miss: obfuscated email addresses, national phone formats, card numbers next
to other numbers, secrets, account and social security numbers, names with titles and street
addresses. It is trained on a bounded set of examples, then applied to all texts without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import find_segment_indices, iter_text_blocks
from farelake.llm.corpus import bottom_k_sample, map_batches, texts
from farelake.llm.pii_examples import Example, generate_synthetic_examples
from farelake.llm.pii_features import (
    CUE_PATTERN,
    FEATURE_BUCKETS,
    Passage,
    build_lattice,
    extract_passages,
)
from farelake.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from farelake.llm.semi_crf import Lattice, Segment, SemiMarkovCrf

_TRAINING_BATCH_SIZE = 64
_DECODING_BATCH_SIZE = 64
_PASSAGES_PER_CHUNK = 1024

_RESULT_SCHEMA = (
    "doc_id long, spans array<struct<kind string, start int, end int, by_pattern boolean>>, "
    "masked_text string"
)
_SPAN_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF for PII detection. Label ``n`` corresponds to ``kinds[n - 1]``."""

    kinds: Sequence[str]
    field: SemiMarkovCrf

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "PiiModel":
        """Train on annotated texts. Spans that contain no cue or are too long are ignored."""
        kinds = sorted({span.kind for example in examples for span in example.spans})
        labelled_passages = [
            (passage, example.spans)
            for example in examples
            for passage in extract_passages(example.text)
        ]
        batches = [
            _build_training_batch(batch, kinds)
            for batch in _batched(labelled_passages, _TRAINING_BATCH_SIZE)
        ]
        return cls(kinds, SemiMarkovCrf.fit(batches, FEATURE_BUCKETS, len(kinds)))

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        examples: int = 3000,
        max_sample_docs: int = 500,
        max_chars_per_doc: int = 400,
    ) -> "PiiModel":
        """Train on ``examples`` synthetic texts that mix fake PII with words from the corpus.

        Words come from the first ``max_chars_per_doc`` characters of up to ``max_sample_docs`` texts.
        """
        sample_df = texts(docs).select(
            F.substring("text", 1, max_chars_per_doc).alias("text"), "doc_id"
        )
        sample_df = bottom_k_sample(
            sample_df, F.xxhash64("doc_id", "text"), max_sample_docs, docs.count()
        )
        words = [
            word
            for row in sample_df.collect()
            for word in row.text.split()
            if not CUE_PATTERN.search(word)
        ]
        return cls.fit(generate_synthetic_examples(words, examples))

    def spans(self, input_texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in each text's highest-scoring segmentation."""
        spans_by_text: list[list[Span]] = [[] for _ in input_texts]
        passages_with_spans = (
            (passage, spans)
            for text, spans in zip(input_texts, spans_by_text)
            for passage in extract_passages(text)
        )
        for chunk in _batched(passages_with_spans, _PASSAGES_PER_CHUNK):
            chunk.sort(key=lambda item: len(item[0].starts))
            for batch in _batched(chunk, _DECODING_BATCH_SIZE):
                lattice = build_lattice([passage for passage, _ in batch])
                for passage_idx, first_token, length, label in self.field.decode(
                    lattice
                ):
                    passage, spans = batch[passage_idx]
                    start = passage.starts[first_token]
                    end = passage.ends[first_token + length - 1]
                    spans.append(Span(self.kinds[label - 1], int(start), int(end)))
        return spans_by_text


def detect_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` and ``masked_text`` with ``[KIND]`` placeholders.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets, and a ``by_pattern`` flag.
    Spans are sorted by start, then by ``PATTERN_KINDS`` order. All pattern matches are kept, even
    when two kinds overlap; a model span is added only if it covers additional characters.
    If ``model`` is omitted, one is trained with ``PiiModel.for_corpus``.

    Null text is treated as empty and has no spans. Rows are processed independently, so null ids
    and duplicate rows need no special handling.
    """
    model = model or PiiModel.for_corpus(docs)

    def detect_and_mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            masked_texts, spans = block["text"].to_pylist(), [
                [] for _ in range(len(block))
            ]
            # Every pattern match also contains a cue, so rows without one can be skipped.
            candidate_indices = np.flatnonzero(
                pc.match_substring_regex(block["text"], CUE_PATTERN.pattern)
            )
            for row_idx, model_spans in zip(
                candidate_indices,
                model.spans([masked_texts[row_idx] for row_idx in candidate_indices]),
            ):
                spans[row_idx] = _combine_spans(masked_texts[row_idx], model_spans)
                masked_texts[row_idx] = _mask_spans(
                    masked_texts[row_idx], spans[row_idx]
                )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "spans": pa.array(spans, _SPAN_LIST_TYPE),
                    "masked_text": masked_texts,
                }
            )

    return map_batches(texts(docs), detect_and_mask, _RESULT_SCHEMA)


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch


def _build_training_batch(
    batch: Sequence[tuple[Passage, Sequence[Span]]], kinds: list[str]
) -> tuple[Lattice, list[Segment]]:
    lattice = build_lattice([passage for passage, _ in batch])
    candidates = set(
        zip(lattice.sequence.tolist(), lattice.start.tolist(), lattice.length.tolist())
    )
    entities = []
    for passage_idx, (passage, spans) in enumerate(batch):
        for kind, start, end in spans:
            first_token, last_token = find_segment_indices(
                passage.starts, [start, end - 1]
            ).tolist()
            if (
                end <= passage.ends[-1]
                and (passage_idx, first_token, last_token - first_token + 1)
                in candidates
            ):
                entities.append(
                    Segment(
                        passage_idx,
                        first_token,
                        last_token - first_token + 1,
                        kinds.index(kind) + 1,
                    )
                )
    return lattice, entities


def _combine_spans(
    text: str, model_spans: Sequence[Span]
) -> list[tuple[str, int, int, bool]]:
    spans, covered = [], np.zeros(len(text), bool)
    for by_pattern, candidates in (
        (True, find_pattern_spans(text)),
        (False, sorted(model_spans)),
    ):
        for kind, start, end in candidates:
            if by_pattern or not covered[start:end].all():
                covered[start:end] = True
                spans.append((kind, start, end, by_pattern))
    rank_by_kind = {kind: rank for rank, kind in enumerate(PATTERN_KINDS)}
    return sorted(
        spans,
        key=lambda span: (span[1], rank_by_kind.get(span[0], len(rank_by_kind)), span),
    )


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    """Replace spans with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""
    parts, offset = [], 0
    for kind, start, end, _ in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
