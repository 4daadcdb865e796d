"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, so a key with dashes, dots or slashes spans several tokens.
The separator between two tokens is a feature of both.
"""

import re

import numpy as np

from seatkeeper.llm.arrays import (
    Spans,
    TextBuffer,
    offsets_to_group_ids,
    hash_spans,
    mask_to_spans,
)
from seatkeeper.llm.crf import FEATURE_BITS

# Character classes for token bytes, one bit each. Lowercase hex letters get their own class.
_CLASS_PATTERNS = (rb"[0-9]", rb"[a-f]", rb"[g-z]", rb"[A-Z]", rb"[\x80-\xff]")
_DIGIT, _CAPITAL = 1 << 0, 1 << 3
_CHAR_CLASS_TABLE = bytes(
    sum(
        1 << bit
        for bit, pattern in enumerate(_CLASS_PATTERNS)
        if re.match(pattern, bytes([code]))
    )
    for code in range(256)
)

_LENGTH_BINS = np.searchsorted([1, 2, 3, 5, 7, 11, 15, 19, 27, 39], np.arange(41))
_CLASS_TRANSITION_BINS = np.searchsorted([0, 1, 2, 4, 8], np.arange(10))

# A text looks like a config file if it has at most this many tokens per setting or per line.
_TOKENS_PER_SETTING = 8
_TOKENS_PER_LINE = 6

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_token_features(texts: TextBuffer) -> tuple[Spans, np.ndarray]:
    """Return the token spans and their hashed features, with one row per feature template."""
    raw = texts.data.tobytes()
    classes = np.frombuffer(raw.translate(_CHAR_CLASS_TABLE), np.uint8)
    starts, stops, token_offsets = tokens = mask_to_spans(classes != 0, texts.offsets)
    has_tokens = np.diff(token_offsets) > 0
    first_idx = token_offsets[:-1][has_tokens]
    last_idx = token_offsets[1:][has_tokens] - 1

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_idx] = 0
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[last_idx] = 0
        return shifted

    class_mask, length_bin, transition_bin = _compute_token_shapes(classes, tokens)
    shape = class_mask << 8 | length_bin
    word = hash_spans(np.frombuffer(raw.lower(), np.uint8), starts, stops)
    separator_stops = np.roll(starts, -1)
    separator_stops[last_idx] = texts.offsets[1:][has_tokens]
    next_separator = hash_spans(texts.data, stops, separator_stops)
    prev_separator = lag(next_separator)
    prev_word = lag(word)

    templates = [
        (class_mask & 0,),
        (class_mask,),
        (shape,),
        (length_bin, transition_bin),
        (word,),
        (prev_word,),
        (prev_word, prev_separator),
        (lag(prev_word),),
        (lead(word),),
        (prev_separator,),
        (prev_separator, lag(shape)),
        (next_separator, lead(shape)),
        (
            class_mask,
            _classify_file_types(texts, tokens)[offsets_to_group_ids(token_offsets)],
        ),
    ]
    features = np.empty((len(templates), len(starts)), np.uint64)
    for template_id, (hashed, parts) in enumerate(
        zip(features, templates, strict=True)
    ):
        hashed[:] = (template_id + 1) << 32
        for part in parts:
            hashed += part
            hashed *= _HASH_MULTIPLIER
        hashed >>= 64 - FEATURE_BITS
    return tokens, features.view(np.int64)


def _compute_token_shapes(classes: np.ndarray, tokens: Spans) -> tuple[np.ndarray, ...]:
    """Return each token's character class bitmask, length bin and class transition count bin."""
    coarse_classes = classes & (_DIGIT | _CAPITAL)
    is_transition = np.zeros(len(classes), np.uint8)
    is_transition[1:] = (
        (coarse_classes[1:] != coarse_classes[:-1])
        & (classes[1:] != 0)
        & (classes[:-1] != 0)
    )
    token_idx = (
        np.searchsorted(tokens.starts, np.flatnonzero(is_transition), side="right") - 1
    )
    transition_counts = np.bincount(token_idx, minlength=len(tokens.starts))
    shape_features = (
        np.bitwise_or.reduceat(classes, tokens.starts),
        _LENGTH_BINS.take(tokens.stops - tokens.starts, mode="clip"),
        _CLASS_TRANSITION_BINS.take(transition_counts, mode="clip"),
    )
    return tuple(feature.astype(np.uint64) for feature in shape_features)


def _classify_file_types(texts: TextBuffer, tokens: Spans) -> np.ndarray:
    """Return two bit flags per text: high assignment density and short lines."""

    def is_dense(marker_mask: np.ndarray, tokens_per_marker: int) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(marker_mask), texts.offsets))
        return counts * tokens_per_marker >= np.diff(tokens.firsts)

    is_config_like = is_dense(
        (texts.data == ord("=")) | (texts.data == ord(":")), _TOKENS_PER_SETTING
    )
    return (
        2 * is_config_like + is_dense(texts.data == ord("\n"), _TOKENS_PER_LINE)
    ).astype(np.uint64)
