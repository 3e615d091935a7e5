"""An incremental UTF-8 state machine for byte streams whose chunks may end in the middle of a character."""

from __future__ import annotations

import numpy as np

from foldwise.llm.batches import counts_to_offsets

REPLACEMENT_BYTES = np.frombuffer("\N{REPLACEMENT CHARACTER}".encode(), np.uint8)

(
    _BROKEN,
    _WHOLE,
    _ONE_MORE,
    _TWO_MORE,
    _THREE_MORE,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = range(9)
# Well-formed byte sequences per the Unicode Standard, as (state, min byte, max byte, next state).
_TRANSITION_RULES = [
    (_WHOLE, 0x00, 0x7F, _WHOLE),
    (_WHOLE, 0xC2, 0xDF, _ONE_MORE),
    (_WHOLE, 0xE0, 0xE0, _AFTER_E0),
    (_WHOLE, 0xE1, 0xEC, _TWO_MORE),
    (_WHOLE, 0xED, 0xED, _AFTER_ED),
    (_WHOLE, 0xEE, 0xEF, _TWO_MORE),
    (_WHOLE, 0xF0, 0xF0, _AFTER_F0),
    (_WHOLE, 0xF1, 0xF3, _THREE_MORE),
    (_WHOLE, 0xF4, 0xF4, _AFTER_F4),
    (_ONE_MORE, 0x80, 0xBF, _WHOLE),
    (_TWO_MORE, 0x80, 0xBF, _ONE_MORE),
    (_THREE_MORE, 0x80, 0xBF, _TWO_MORE),
    (_AFTER_E0, 0xA0, 0xBF, _ONE_MORE),
    (_AFTER_ED, 0x80, 0x9F, _ONE_MORE),
    (_AFTER_F0, 0x90, 0xBF, _TWO_MORE),
    (_AFTER_F4, 0x80, 0x8F, _TWO_MORE),
]


def _build_transition_table() -> np.ndarray:
    table = np.full((_AFTER_F4 + 1, 256), _BROKEN, np.uint8)
    for state, min_byte, max_byte, next_state in _TRANSITION_RULES:
        table[state, min_byte : max_byte + 1] = next_state
    return table


_TRANSITION_TABLE = _build_transition_table()


class Utf8Stream:
    """Emits only complete characters, replacing each invalid byte or truncated sequence with a single U+FFFD."""

    def __init__(self):
        self._unfinished = np.zeros(0, np.uint8)

    def feed(
        self, data: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume a chunk and return the valid UTF-8 bytes it completes, with ``text_ends`` remapped to that output.

        An incomplete trailing character is buffered until the next call, unless its text ends there.
        """
        text_ends = text_ends + len(self._unfinished)
        data = np.concatenate([self._unfinished, data])
        is_text_end = np.zeros(len(data) + 1, bool)
        is_text_end[text_ends] = True
        starts, stops, states = _find_multibyte_sequences(data, is_text_end)
        has_partial_char = (
            len(starts)
            and states[-1] > _WHOLE
            and stops[-1] == len(data)
            and not is_text_end[-1]
        )
        n_consumed = starts[-1] if has_partial_char else len(data)
        data, self._unfinished = data[:n_consumed], data[n_consumed:].copy()
        is_invalid = (states != _WHOLE) & (starts < n_consumed)
        return (
            _replace_invalid_sequences(
                data, text_ends, starts[is_invalid], stops[is_invalid]
            )
            if is_invalid.any()
            else (data, text_ends)
        )


def _find_multibyte_sequences(
    data: np.ndarray, is_text_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and final state of each non-ASCII sequence, with orphan continuation bytes first.

    A lead byte always resets the state machine, so the sequences from all lead bytes can be advanced in parallel.
    """
    non_ascii = np.flatnonzero(data >= 0x80)
    starts = non_ascii[data[non_ascii] >= 0xC0]
    stops = starts + 1
    states = _TRANSITION_TABLE[_WHOLE, data[starts]]
    is_consumed = np.zeros(len(data), bool)
    is_consumed[starts] = True
    active = np.flatnonzero(states > _WHOLE)
    while len(active):
        active = active[(stops[active] < len(data)) & ~is_text_end[stops[active]]]
        next_states = _TRANSITION_TABLE[states[active], data[stops[active]]]
        active = active[next_states != _BROKEN]
        next_states = next_states[next_states != _BROKEN]
        is_consumed[stops[active]] = True
        states[active] = next_states
        stops[active] += 1
        active = active[next_states != _WHOLE]
    orphans = non_ascii[~is_consumed[non_ascii]]
    return (
        np.append(orphans, starts),
        np.append(orphans + 1, stops),
        np.append(np.full(len(orphans), _BROKEN), states),
    )


def _replace_invalid_sequences(
    data: np.ndarray, text_ends: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    output_widths = np.ones(len(data), np.int64)
    for offset in (1, 2):
        output_widths[starts[stops - starts > offset] + offset] = 0
    output_widths[starts] = len(REPLACEMENT_BYTES)
    output_offsets = counts_to_offsets(output_widths)
    output = data.repeat(output_widths)
    output[output_offsets[starts, None] + np.arange(len(REPLACEMENT_BYTES))] = (
        REPLACEMENT_BYTES
    )
    return output, output_offsets[text_ends]
