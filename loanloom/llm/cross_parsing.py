"""Ziv-Merhav cross parsing (1993): greedily split texts into the longest phrases found in a reference text."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Texts are split into windows of this many bytes and parsed in lockstep. Phrases never span windows.
WINDOW_BYTES = 1_024

_SPACE = 0x20


class PhraseAutomaton(NamedTuple):
    """Suffix automaton of a ``length``-byte text, stored as a flat transition table and a byte-to-symbol map.

    ``table[state + symbol]`` is twice the next state, plus 1 if the match failed and the symbol starts
    a new phrase. State 0 matches nothing; parsing starts there and resets to it on an out-of-alphabet byte.
    """

    table: np.ndarray
    symbol_of: np.ndarray
    length: int

    @classmethod
    def of(cls, text: str) -> "PhraseAutomaton":
        alphabet, symbols = np.unique(
            _normalize_texts(pa.array([text]))[0], return_inverse=True
        )
        num_symbols = len(alphabet) + 1
        byte_to_symbol = np.full(256, len(alphabet), np.int32)
        byte_to_symbol[alphabet] = np.arange(len(alphabet))

        transitions = _build_suffix_automaton(symbols.tolist())
        restart_entries = [
            2 * num_symbols * (transitions[0].get(symbol, -1) + 1) + 1
            for symbol in range(num_symbols)
        ]
        table = np.tile(np.array(restart_entries, np.int32), (len(transitions) + 1, 1))
        for state, state_transitions in enumerate(transitions, start=1):
            for symbol, next_state in state_transitions.items():
                table[state, symbol] = 2 * num_symbols * (next_state + 1)
        return cls(table.ravel(), byte_to_symbol, len(symbols))


def count_phrases(texts: pa.Array, automata: Sequence[PhraseAutomaton]) -> np.ndarray:
    """Return phrase counts with one row per text and one column per automaton. Requires at least one text."""
    data, lengths = _normalize_texts(texts)
    window_counts = -(-lengths // WINDOW_BYTES)
    text_indices = lengths_to_segment_ids(window_counts)
    window_offsets = (
        concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    window_sizes = np.minimum(lengths[text_indices] - window_offsets, WINDOW_BYTES)
    order = np.argsort(-window_sizes, kind="stable")
    bytes_by_step = list(
        _iter_window_bytes(
            data,
            (lengths_to_offsets(lengths)[text_indices] + window_offsets)[order],
            window_sizes[order],
        )
    )

    counts = np.empty((len(texts), len(automata)))
    for automaton_index, (table, byte_to_symbol, _) in enumerate(automata):
        states = np.zeros(len(order), np.int32)
        phrase_counts = np.zeros(len(order), np.int32)
        for step_bytes in bytes_by_step:
            entries = table.take(
                states[: len(step_bytes)] + byte_to_symbol.take(step_bytes)
            )
            phrase_counts[: len(step_bytes)] += entries & 1
            states = entries >> 1
        counts[:, automaton_index] = np.bincount(
            text_indices[order], phrase_counts, len(texts)
        )
    return counts


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, pad each end with a space, and collapse runs of non-letter ASCII to one space.
    Return the concatenated UTF-8 bytes and the byte length of each text."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""
    )
    offsets = lengths_to_offsets(byte_lengths(padded))
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    dropped_counts = np.diff(np.searchsorted(np.flatnonzero(~keep_mask), offsets))
    return (
        np.where(is_letter, data, np.uint8(_SPACE))[keep_mask],
        np.diff(offsets) - dropped_counts,
    )


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return the suffix automaton's transitions. Paths from state 0 match exactly the substrings of ``symbols``."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol], state = (
                    suffix_links[last],
                    suffix_links[state],
                )
    return transitions


def _iter_window_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """For each offset, yield the byte at that offset in every window that has one. Windows must be sorted longest first."""
    for offset, num_active in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):
        yield data[offset:].take(starts[:num_active])
