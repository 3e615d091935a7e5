"""Byte-pair encoding as a deterministic automaton, compiled from a ``tokenizer.json`` file.

The state after a prefix of a word is the last token of that prefix's encoding. A transition ``state --token--> merged``
means that ``token``, read in that state, merges with the end of the prefix. Encoding reads each symbol once and follows
transitions; it never searches for the best pair or compares merge ranks, because those are resolved at compile time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import regex
from tokenizers import Tokenizer

# The two supported pre-tokenization patterns: whitespace is either dropped or prefixed to the next word.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Up to this code point, all Unicode versions agree on letters and case, and there are no combining characters.
_LAST_LATIN_CHAR = "\u024f"


class MergeAutomaton:
    """Transition table built from BPE merges, given as (left, right, merged) token IDs in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_tokens: int):
        self.start = n_tokens
        self.arcs: list[dict[int, int]] = [{} for _ in range(n_tokens + 1)]
        self.spans = [1] * n_tokens
        pending_ids = {merged_id for _, _, merged_id in merges}
        for left_id, right_id, merged_id in merges:
            if (
                left_id in pending_ids
                or right_id in pending_ids
                or merged_id not in pending_ids
            ):
                raise ValueError(
                    "Every token must be made by one merge, ahead of the merges that use it."
                )
            pending_ids.remove(merged_id)
            self._add_gadget(left_id, right_id, merged_id)

    def _add_gadget(self, left_id: int, right_id: int, merged_id: int) -> None:
        """Add the state and transition for one merge to the automaton built from all earlier merges.

        The new state copies the transitions of ``right_id``, because a higher-priority merge can still consume the
        right token before this merge applies. For the same reason, an existing transition from ``left_id`` takes
        precedence over the new one.
        """
        self.arcs[merged_id] = self.arcs[right_id].copy()
        self.arcs[left_id].setdefault(right_id, merged_id)
        self.spans[merged_id] = self.spans[left_id] + self.spans[right_id]

    def run(self, symbols: Iterable[int]) -> list[int]:
        """Encode the symbols of one word as token IDs in linear time."""
        arcs = self.arcs
        spans = self.spans
        states = [self.start]
        for token_id in symbols:
            while token_id in (transitions := arcs[states[-spans[token_id]]]):
                token_id = transitions[token_id]
            states.append(token_id)
        token_ids, end = [], len(states) - 1
        while end:
            token_ids.append(states[end])
            end -= spans[states[end]]
        return token_ids[::-1]


class Vocabulary:
    """Byte-level BPE tokenizer consisting of a pre-tokenizer, a merge automaton and the byte label of each token."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        vocab = config["model"]["vocab"]
        self._lowercases = uses_end_of_word_suffix(config)
        self._words = regex.compile(
            WORD_END_PATTERN if self._lowercases else BYTE_LEVEL_PATTERN
        ).findall
        self._splitter = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(regex.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        self._around_specials = regex.compile(f"({special_pattern or '(?!)'})").split

        alphabet = _byte_alphabet()
        self._byte_of = {char: byte for byte, char in enumerate(alphabet)}
        self._inner_symbols = [vocab[char] for char in alphabet]
        self._last_symbols = [
            vocab[char + (model["end_of_word_suffix"] or "")] for char in alphabet
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.automaton = MergeAutomaton(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
            max(vocab.values()) + 1,
        )

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        to_bytes = self._to_bytes if config["decoder"] else str.encode
        self.labels = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        self.separator = b"" if config["decoder"] else b" "

    def encode(self, text: str) -> list[int]:
        """Encode text as token IDs. Special tokens in the text map to their IDs; no others are added."""
        token_ids = []
        inner_ids = self._inner_symbols
        last_ids = self._last_symbols
        encode_word = self.automaton.run
        for segment in self._around_specials(text):
            if segment in self._special_ids:
                token_ids.append(self._special_ids[segment])
                continue
            for word in self._split(segment):
                symbols = [inner_ids[byte] for byte in word]
                symbols[-1] = last_ids[word[-1]]
                token_ids += encode_word(symbols)
        return token_ids

    def _split(self, text: str) -> Iterable[bytes]:
        """Normalize and pre-tokenize text into UTF-8 encoded words.

        Outside the Latin range the result depends on the Unicode version, so that case falls back to ``tokenizers``.
        """
        if text.isascii() or max(text) <= _LAST_LATIN_CHAR:
            return map(
                str.encode, self._words(text.lower() if self._lowercases else text)
            )
        normalized = (
            self._splitter.normalizer.normalize_str(text) if self._lowercases else text
        )
        return [
            self._to_bytes(word)
            for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _to_bytes(self, token: str) -> bytes:
        return bytes(map(self._byte_of.__getitem__, token))


def _byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if visible, otherwise the next unused code point from U+0100."""
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(fallback_codes))
        for byte in range(0x100)
    ]


def uses_end_of_word_suffix(config: dict) -> bool:
    """Return True for an end-of-word suffix tokenizer and False for a plain byte-level one.

    Raises ``ValueError`` for any other configuration, since encoding would produce incorrect token IDs.
    """

    def like(settings: dict | None, **expected) -> bool:
        return all(
            (settings or {}).get(key) == value for key, value in expected.items()
        )

    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    uses_suffix = (
        len(steps) == 2
        and like(config["normalizer"], normalizers=_WORD_END_NORMALIZERS)
        and like(
            steps[0],
            pattern={"Regex": WORD_END_PATTERN},
            behavior="Removed",
            invert=True,
        )
    )
    unsupported_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if uses_suffix else []),
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (uses_suffix or (len(steps) == 1 and not config["normalizer"]))
        and like(
            steps[-1],
            type="ByteLevel",
            add_prefix_space=False,
            use_regex=not uses_suffix,
        )
        and (not config["decoder"] or like(config["decoder"], type="ByteLevel"))
        and all(
            regex.fullmatch("[!-~]+", token["content"])
            for token in config["added_tokens"]
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE tokenizers, with or without word ends, are supported."
        )
    return uses_suffix
