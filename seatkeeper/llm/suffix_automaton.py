"""A word-level suffix automaton over reference passages."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Words are never empty, so this separator prevents matches from crossing passage boundaries.
_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """A suffix automaton whose states group word sequences with the same end positions.

    Attributes:
        moves: Transition table for each state, mapping a word to the next state.
        links: Suffix link for each state, pointing to its longest suffix that also ends elsewhere.
        lengths: Length in words of each state's longest sequence.
        earliest: Lowest id of any document containing each state's sequences.
    """

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    earliest: list[int]


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> SuffixAutomaton:
    """Build a suffix automaton from ``(doc_id, text)`` pairs in linear time and space."""
    transitions, links, lengths, min_doc_ids = automaton = SuffixAutomaton(
        [{}], [-1], [0], [0]
    )
    interned_words: dict[bytes, bytes] = {}
    last = 0
    for doc_id, text in sorted(passages):
        for raw_word in (*text.split(), _SEPARATOR):
            word = interned_words.setdefault(raw_word, raw_word)
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            min_doc_ids.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            # Clone the target state, because its shorter sequences now also end at this position.
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            min_doc_ids.append(min_doc_ids[target])
            links[target] = links[last] = clone = len(transitions) - 1
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
    return automaton


def compute_matching_statistics(
    automaton: SuffixAutomaton, words: Sequence[bytes], doc_id: int
) -> Iterator[int]:
    """Yield the length of the longest match ending at each word, considering only lower doc ids."""
    transitions, links, lengths, min_doc_ids = automaton
    state = match_length = 0
    for word in words:
        while True:
            next_state = transitions[state].get(word)
            if next_state is not None and min_doc_ids[next_state] < doc_id:
                state, match_length = next_state, match_length + 1
                break
            if not state:
                break
            state = links[state]
            match_length = lengths[state]
        yield match_length


def find_maximal_spans(match_lengths: Iterable[int], min_words: int) -> list[list[int]]:
    """Merge matches of at least ``min_words`` words into maximal ``[start, stop]`` spans."""
    spans: list[list[int]] = []
    for stop, match_length in enumerate(match_lengths, start=1):
        if match_length < min_words:
            continue
        if spans and stop - match_length <= spans[-1][1]:
            spans[-1][1] = stop
        else:
            spans.append([stop - match_length, stop])
    return spans
