"""Tests for secret patterns and the CRF tagger. All credentials in this file are fake."""

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from seatkeeper.llm import crf
from tests.llm.documents import create_corpus_df, make_edge_case_rows, prose

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
PATTERNS = [(ASSIGNMENT, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]


def path_score(tags, emissions, transitions):
    transition_score = sum(
        transitions[prev, curr]
        for prev, curr in pairwise([crf.OUTSIDE, *tags, crf.OUTSIDE])
    )
    return transition_score + sum(
        emissions[pos, tag - 1] for pos, tag in enumerate(tags) if tag != crf.OUTSIDE
    )


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(-1.5, 3, (11, 2))
    transitions = rng.normal(0, 1, (3, 3))
    offsets = np.array([0, 5, 5, 11])
    tags = crf.decode(emissions, transitions, offsets)
    for start, stop in pairwise(offsets):
        paths = product(crf.TAGS, repeat=stop - start)
        best_score = max(
            path_score(path, emissions[start:stop], transitions) for path in paths
        )
        assert path_score(
            tags[start:stop], emissions[start:stop], transitions
        ) == pytest.approx(best_score)


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    potentials = rng.random((4, 1, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((4, 3))
    transition_counts = np.zeros((3, 3))
    for path in map(np.array, product(crf.TAGS, repeat=4)):
        weight = (
            potentials[range(4), 0, path].prod()
            * transitions[path[:-1], path[1:]].prod()
        )
        marginals[range(4), path] += weight
        np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    actual_marginals, actual_counts = crf.forward_backward(potentials, transitions)
    assert actual_marginals[:, 0] == pytest.approx(marginals / marginals[0].sum())
    assert actual_counts == pytest.approx(transition_counts / marginals[0].sum())
