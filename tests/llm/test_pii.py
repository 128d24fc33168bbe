"""Test PII patterns against reference regexes, and the CRF against brute force and held-out text.

All addresses, numbers, names and keys in this file are synthetic.
"""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.pii import PiiModel, detect_pii
from farelake.llm.pii_examples import generate_synthetic_examples
from farelake.llm.pii_patterns import find_pattern_spans
from farelake.llm.semi_crf import Lattice, Segment, SemiMarkovCrf
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

MASKING_CASES = {
    "Write to ann.lee@mail.example.org, 😀 or 10.0.0.255.": "Write to [EMAIL], 😀 or [IP].",
    "Pay 4111 1111 1111 1111 or ring +1 (202) 555-0143": "Pay [CARD] or ring [PHONE]",
    "ask jane [at] example [dot] com about it": "ask [EMAIL] about it",
    "our desk is (202) 555-0177 by day": "our desk is [PHONE] by day",
    'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" here': 'set token = "[SECRET]" here',
    "we met Dr. Alma Quint at 42 Linden Street today": "we met Dr. [NAME] at [ADDRESS] today",
    "the form says SSN 000-12-3456 twice": "the form says SSN [SSN] twice",
}
TEXTS_WITHOUT_PII = [
    "Licensed under the Apache License, Version 2.0.",
    "On 2024-03-09 at 12:30 we sold 1,250 units for 99.50 each.",
    "Release 3.11.4 fixed 27 bugs (2023) and 999.1.1.1 is no address.",
]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.for_corpus(create_documents_df(spark, make_edge_case_documents()))


def find_reference_matches(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        doubled = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.-+ (0é", "b@c.d", "1.2", ".256", "4111111111111111", "+155501"]
        )
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_matches(
        "".join(fragments)
    )


def test_masks_pii_and_preserves_edge_case_and_pii_free_rows(spark, model):
    rows = make_edge_case_documents() + list(
        enumerate(
            [*MASKING_CASES, *TEXTS_WITHOUT_PII, "7" * 200_000, "a" * 200_000 + "@"]
        )
    )
    results = detect_pii(
        with_clashing_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert Counter((row.doc_id, row.masked_text) for row in results) == Counter(
        (doc_id, MASKING_CASES.get(text, text or "")) for doc_id, text in rows
    )
    pattern_spans = Counter(
        span[:3] for row in results for span in row.spans if span.by_pattern
    )
    assert pattern_spans == Counter(
        span for text in MASKING_CASES for span in find_reference_matches(text)
    )


def test_detects_all_entities_across_passage_boundaries(spark, model):
    text = " and ".join(f"202-555-{line:04}" for line in range(600))
    (result,) = detect_pii(create_documents_df(spark, [(1, text)]), model).collect()
    assert (
        result.masked_text == " and ".join(["[PHONE]"] * 600)
        and len(result.spans) == 600
    )


def test_crf_has_high_precision_and_recall_on_held_out_examples(model):
    examples = generate_synthetic_examples(
        generate_text("held out", 500).split(), 600, seed=1
    )
    predictions = model.spans([example.text for example in examples])
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, examples)
    )
    assert true_positives > 0.95 * sum(map(len, predictions))
    assert true_positives > 0.95 * sum(len(example.spans) for example in examples)


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert detect_pii(docs, PiiModel.for_corpus(docs, examples=20)).collect() == []


def enumerate_segmentations(num_tokens, start=0):
    """Yield every segmentation of one sequence, using entities of 1 to 3 tokens and 2 labels."""
    if start == num_tokens:
        yield []
        return
    yield from enumerate_segmentations(num_tokens, start + 1)
    for length in range(1, min(3, num_tokens - start) + 1):
        for label in (1, 2):
            for rest in enumerate_segmentations(num_tokens, start + length):
                yield [Segment(0, start, length, label), *rest]


@pytest.mark.parametrize("seed", range(3))
def test_crf_decoding_and_gradients_match_brute_force(seed):
    rng, num_tokens = np.random.default_rng(seed), 6
    spans = [
        (start, n)
        for start in range(num_tokens)
        for n in (1, 2, 3)
        if start + n <= num_tokens
    ]
    feature_ids = np.arange(len(spans))[:, None]
    lattice = Lattice(
        (1, num_tokens + 2, 3),
        np.zeros(len(spans), int),
        *np.array(spans).T,
        feature_ids,
    )
    crf = SemiMarkovCrf(
        rng.normal(size=(len(spans), 2)), rng.normal(size=(3, 3)) * [0, 1, 1]
    )

    def count_features(entities):
        features = np.zeros((len(spans), 2))
        transitions = np.zeros((3, 3))
        label_by_end = {
            entity.start + entity.length: entity.label for entity in entities
        }
        for _, start, length, label in entities:
            features[spans.index((start, length)), label - 1] += 1
            transitions[label_by_end.get(start, 0), label] += 1
        return np.append(features, transitions)

    segmentations = list(enumerate_segmentations(num_tokens))
    feature_counts = np.array([count_features(entities) for entities in segmentations])
    potentials = np.exp(feature_counts @ np.append(crf.weights, crf.transitions))
    assert crf.decode(lattice) == segmentations[potentials.argmax()]
    gradient = np.append(*crf.gradients(lattice, segmentations[100]))
    assert gradient == pytest.approx(
        feature_counts[100] - potentials @ feature_counts / potentials.sum(), abs=1e-5
    )
