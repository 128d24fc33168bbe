"""Candidate segment generation and segment-level features for PII detection.

An entity has at most ``MAX_ENTITY_TOKENS`` tokens and must contain a *cue*: a digit, a literal or
obfuscated at sign, or an uppercase letter after a title. Text far from any cue cannot contain an
entity, so only the passages around cues are passed to the model.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from farelake.llm.arrays import find_segment_indices, mix64
from farelake.llm.pii_patterns import luhn_sum
from farelake.llm.semi_crf import Lattice

MAX_ENTITY_TOKENS = 16
FEATURE_BUCKETS = 1 << 16

# The last character of each match falls inside the candidate entity.
CUE_PATTERN = re.compile(
    r"[0-9]+|@|[\[(]at[\])]| dot (?:com|org|net)|(?:Mrs?|Ms|Dr|Prof|name is)\.? [A-Z]"
)

_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S|\n")
_CONTEXT_TOKENS = 3
_CONTEXT_CHARS = 256
_PASSAGE_CHARS = 2048


class Passage(NamedTuple):
    """A window of tokens, with start and end offsets and a feature row for each token."""

    starts: np.ndarray
    ends: np.ndarray
    traits: np.ndarray


class _TokenFeatures(NamedTuple):
    """Hashes of a token's word, class and exact shape, plus counts aggregated over a span."""

    word: int
    kind: int
    shape: int
    digits: int
    luhn_at_end: int
    luhn_before_one: int
    above_byte: int
    spaced: int = 0
    cued: int = 0


def extract_passages(text: str) -> Iterator[Passage]:
    """Yield the passages around all cues in a text. Long runs of cues give overlapping passages."""
    cue_offsets: list[int] = []
    for match in CUE_PATTERN.finditer(text):
        offset = match.end() - 1
        if cue_offsets and (
            offset - cue_offsets[-1] > _CONTEXT_CHARS
            or offset - cue_offsets[0] > _PASSAGE_CHARS
        ):
            yield _build_passage(text, cue_offsets)
            cue_offsets = []
        cue_offsets.append(offset)
    if cue_offsets:
        yield _build_passage(text, cue_offsets)


def _build_passage(text: str, cue_offsets: list[int]) -> Passage:
    token_matches = _TOKEN_PATTERN.finditer(
        text, max(cue_offsets[0] - _CONTEXT_CHARS, 0), cue_offsets[-1] + _CONTEXT_CHARS
    )
    starts, ends = np.array([token.span() for token in token_matches]).T
    cue_indices = find_segment_indices(starts, cue_offsets)
    margin = MAX_ENTITY_TOKENS + _CONTEXT_TOKENS
    window = np.arange(
        max(cue_indices[0] - margin + 1, 0), min(cue_indices[-1] + margin, len(starts))
    )
    starts, ends = starts[window], ends[window]
    features = np.array(
        [_extract_token_features(text[start:end]) for start, end in zip(starts, ends)],
        np.uint64,
    )
    columns = _TokenFeatures(*features.T)
    columns.spaced[:] = np.append(True, starts[1:] > ends[:-1])
    columns.cued[cue_indices - window[0]] = 1
    return Passage(starts, ends, features)


def _extract_token_features(token: str) -> _TokenFeatures:
    word, digits = token.lower(), re.sub(r"[^0-9]+", "", token)
    if digits == token:
        word = kind = "number"
        shape = f"{min(len(token), 20)} digits"
    elif digits:
        word = kind = "code"
        shape = f"code of {min(len(token).bit_length(), 5)}"
    elif token.isalpha() and word not in ("at", "dot"):
        kind, shape = "word", "capitalised" if token[0].isupper() else "small"
    else:
        kind = shape = word
    hashes = (zlib.crc32(text.encode()) for text in (word, kind, shape))
    exceeds_octet = len(digits) > 3 or int(digits or 0) > 255
    return _TokenFeatures(
        *hashes, len(digits), luhn_sum(digits), luhn_sum(digits + "0"), exceeds_octet
    )


def build_lattice(passages: Sequence[Passage]) -> Lattice:
    """Build a lattice of all segments containing a cue, extending each start one token at a time."""
    token_counts = np.array([len(passage.starts) for passage in passages])
    max_tokens = token_counts.max()
    padding = MAX_ENTITY_TOKENS + 2 * _CONTEXT_TOKENS
    padded = np.zeros(
        (len(_TokenFeatures._fields), len(passages), max_tokens + padding), np.uint64
    )
    for row, passage in enumerate(passages):
        padded[:, row, _CONTEXT_TOKENS : _CONTEXT_TOKENS + token_counts[row]] = (
            passage.traits.T
        )

    (
        kind_hash,
        shape_hash,
        kind_mask,
        digit_counts,
        luhn,
        luhn_shifted,
        exceeds_octet,
        space_counts,
        has_cue,
    ) = np.zeros((9, len(passages), max_tokens), np.uint64)
    candidates = []
    for length in range(1, MAX_ENTITY_TOKENS + 1):
        new_token = _TokenFeatures(
            *padded[:, :, _CONTEXT_TOKENS + length - 1 :][:, :, :max_tokens]
        )
        has_space = new_token.spaced * (length > 1)
        kind_hash = mix64(kind_hash + new_token.kind + has_space)
        shape_hash = mix64(shape_hash + new_token.shape + has_space)
        kind_mask |= np.uint64(1) << mix64(new_token.kind) % 64
        is_odd = new_token.digits % 2 == 1
        luhn, luhn_shifted = (
            np.where(is_odd, luhn_shifted, luhn) + new_token.luhn_at_end,
            np.where(is_odd, luhn, luhn_shifted) + new_token.luhn_before_one,
        )
        digit_counts = digit_counts + new_token.digits
        space_counts = space_counts + has_space
        exceeds_octet = exceeds_octet | new_token.above_byte
        has_cue = has_cue | new_token.cued

        idx = passage_idx, start = np.nonzero(
            (has_cue > 0) & (np.arange(max_tokens) + length <= token_counts[:, None])
        )
        prev3, prev2, prev1, first, last, next1 = (
            _TokenFeatures(*padded[:, passage_idx, _CONTEXT_TOKENS + start + offset])
            for offset in (-3, -2, -1, 0, length - 1, length)
        )
        passes_luhn = (luhn[idx] % 10 == 0) & (digit_counts[idx] >= 13)
        features = [
            (kind_hash[idx],),
            (shape_hash[idx],),
            (shape_hash[idx], passes_luhn),
            (kind_hash[idx], exceeds_octet[idx]),
            (kind_mask[idx], space_counts[idx]),
            (kind_mask[idx], digit_counts[idx], passes_luhn),
            (kind_mask[idx], first.shape, last.shape),
            (prev1.shape, first.spaced, first.shape),
            (last.shape, next1.spaced, next1.shape),
            (first.word,),
            (last.word,),
            (prev1.word, first.kind),
            (prev2.word, prev1.kind, first.kind),
            (prev3.word, prev1.kind, first.kind),
            (np.full(len(start), length),),
        ]
        hashed_features = np.stack(
            [
                _hash_features(template_id, parts)
                for template_id, parts in enumerate(features)
            ],
            axis=1,
        )
        candidates.append(
            (passage_idx, start, np.full(len(start), length), hashed_features)
        )
    return Lattice(
        (len(passages), max_tokens, MAX_ENTITY_TOKENS),
        *map(np.concatenate, zip(*candidates)),
    )


def _hash_features(template_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.uint64(template_id << 40)
    for part in parts:
        hashes = mix64(hashes + part.astype(np.uint64))
    return (hashes % FEATURE_BUCKETS).astype(np.int32)
