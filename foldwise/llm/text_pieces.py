"""Pre-tokenization: split texts into the pieces that a byte-level tokenizer encodes independently."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from foldwise.llm.batches import to_binary_array, counts_to_offsets, get_text_buffers

# Split pattern of the 50k byte-level vocabularies: contractions, then runs of letters, numbers, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]
_WHITE_SPACE = pa.array(
    regex.findall(r"\s", "".join(map(chr, range(0x3001)))), pa.large_string()
)
_SYMBOL, _LETTER, _NUMBER, _SPACE = range(4)


def pretokenize(
    texts: pa.Array, pattern: str = SPLIT_PATTERN
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened matches of ``pattern`` in all texts, and the offsets that delimit each text's matches.

    ``SPLIT_PATTERN`` uses a vectorized fast path, because its matches can be derived from the classes of adjacent
    characters.
    """
    if pattern == SPLIT_PATTERN:
        data, offsets = get_text_buffers(texts)
        boundaries = _find_default_boundaries(data, offsets)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    matches = [
        [match[0] for match in regex.finditer(pattern, text)]
        for text in texts.to_pylist()
    ]
    return pa.array(matches, pa.list_(pa.large_string())).flatten(), counts_to_offsets(
        list(map(len, matches))
    )


def _find_default_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is an ASCII space, it joins the next piece.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_text_boundary[1:-1]
    )
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            match_starts = match_starts[~is_text_boundary[match_starts + offset]]
            match_starts = match_starts[data[match_starts + offset] == byte]
        is_boundary[match_starts + 1] = False
        is_boundary[match_starts + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to. ``data`` must be valid UTF-8."""
    char_classes = _classify_characters(
        pa.array(map(chr, range(256)), pa.large_string())
    )[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    starts = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    char_classes[non_ascii] = _classify_characters(
        to_binary_array(data[non_ascii], starts).view(pa.large_string())
    ).repeat(np.diff(starts))
    return char_classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    conditions = [
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.is_in(characters, _WHITE_SPACE),
    ]
    masks = [condition.to_numpy(zero_copy_only=False) for condition in conditions]
    return np.select(masks, [_LETTER, _NUMBER, _SPACE], _SYMBOL).astype(np.uint8)
