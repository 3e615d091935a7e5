"""Finding and redacting secrets, with built-in functions only.

Rules find the secrets that have a known shape. The others give themselves away by being random: a window slides over
each candidate string, and stretches whose Shannon entropy is high for their character class are reported, except for
what an allow-list clears. Each step updates two character counts and the entropy; no window is counted afresh.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from foldwise.functions.sql import as_column
from foldwise.llm.columns import evaluate_once, prefix_sums, text_or_empty

# Long runs and texts are worked on in pieces, so that no step copies more than one piece.
CHUNK_CHARACTERS = 2048

_RANGES_TYPE = "array<struct<start:int,end:int>>"
_SENTINEL_CHAR_CODE = 127


@dataclass(frozen=True)
class SecretRule:
    """Secrets of a known shape. A match counts if its value, the ``group`` that ends it, reaches ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """``window`` characters in a row of an ASCII ``alphabet`` look random when their entropy reaches ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# A value assigned to a telling name, an access key id, and a long run of lowercase hex digits.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Each bound lies below what most random windows reach, and above what words, names and decimal numbers do.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=32, min_bits=3.35),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=26, min_bits=3.9
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=28,
        min_bits=4.25,
    ),
)

# Strings that look random and are no secrets: UUIDs, integrity digests, placeholders and spelled-out alphabets.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-.*",
    r"(?<![A-Za-z0-9])[A-Za-z0-9]{0,64}?(?i:example|placeholder|changeme|abcdefgh|01234567)[A-Za-z0-9]{0,64}",
)


@dataclass(frozen=True)
class SecretScanner:
    """What to look for. The Java patterns of ``allow_list`` clear what they match within a candidate string.

    The rest of that candidate is still scanned, and findings of rules always stay.
    """

    rules: tuple[SecretRule, ...] = RULES
    classes: tuple[CharacterClass, ...] = CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: Column | str, values_only: bool = False) -> Column:
        """All findings in a whole text, as an array of ``kind``, ``start`` and ``end``; none in a null text.

        Positions are code points from 0, with the end excluded. Spans are ordered by start, then by kind as listed.
        Those of one kind do not overlap; those of different kinds may. A rule's span is its whole match, or with
        ``values_only`` just the value in it.
        """
        kinds = array(*(lit(finder.kind) for finder in (*self.rules, *self.classes)))

        def ranked(whole: Column) -> Column:
            found = [
                _tag_ranges(_find_rule_ranges(whole, rule, values_only), rank)
                for rank, rule in enumerate(self.rules)
            ]
            return sort_array(
                concat(*found, *([self._random_spans(whole)] if self.classes else []))
            )

        def named(span: Column) -> Column:
            return struct(
                kinds[span.rank].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            )

        return transform(evaluate_once(text_or_empty(text), ranked), named)

    def _random_spans(self, text: Column) -> Column:
        def of_class(candidate: Column, rank: int, chars: CharacterClass) -> Column:
            def of_run(run: Column) -> Column:
                return _tag_ranges(
                    _find_high_entropy_ranges(run.text, chars),
                    rank,
                    shift=candidate.start + run.start,
                )

            return flatten(
                transform(
                    _find_matches(
                        candidate.text, _build_run_pattern(chars.alphabet, chars.window)
                    ),
                    of_run,
                )
            )

        def of_candidate(candidate: Column) -> Column:
            return concat(
                *(
                    of_class(candidate, *ranked)
                    for ranked in enumerate(self.classes, len(self.rules))
                )
            )

        any_class = _build_run_pattern(
            "".join(c.alphabet for c in self.classes),
            min(c.window for c in self.classes),
        )
        allowed = "|".join(f"(?:{pattern})" for pattern in self.allow_list) or "(?!)"
        cleared = transform(
            _find_matches(text, any_class),
            lambda run: run.withField("text", _mask_matches(run.text, allowed)),
        )
        return flatten(transform(cleared, of_candidate))


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), text_column: str = "text"
) -> DataFrame:
    """Add ``secrets``, the spans of ``Scanner.spans``, to every row, in place of any column with that name.

    Rows are independent of each other, so nothing is shuffled and repeated rows get equal findings. No rows give no
    rows. Time and memory grow in proportion to a text's length, also where it holds megabytes of random characters.
    """
    return docs.withColumn("secrets", scanner.spans(text_column))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[REDACTED]",
    text_column: str = "text",
) -> DataFrame:
    """Put one ``marker`` in place of each stretch of overlapping or touching findings.

    The name that a value is assigned to stays, and so does every row. Texts without findings, null ones included, and
    all other columns are unchanged.
    """
    text = as_column(text_column)

    def redacted(spans: Column) -> Column:
        return when(
            size(spans) > 0, array_join(_split_around_spans(text, spans), marker)
        ).otherwise(text)

    return docs.withColumn(
        text_column, evaluate_once(scanner.spans(text, values_only=True), redacted)
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """A pattern for long runs of an alphabet, written as ranges because Java matches those faster than lists."""
    codes = {ord(character) for character in alphabet}
    firsts, lasts = (
        sorted(chr(code) for code in codes if code + step not in codes)
        for step in (-1, 1)
    )
    ranges = "".join(
        f"{re.escape(first)}-{re.escape(last)}" for first, last in zip(firsts, lasts)
    )
    return f"[{ranges}]{{{min_length},}}"


def _find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches as ``text``, ``start`` and ``end``, placed by summing up lengths."""

    def placed(match: Column, end: Column) -> Column:
        return struct(
            match.alias("text"), (end - length(match)).alias("start"), end.alias("end")
        )

    def locate(found: Column) -> Column:
        gaps = when(
            size(found) > 0, F.slice(split(text, pattern), 1, size(found))
        ).otherwise(found)
        ends = prefix_sums(
            zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(found, ends, placed)

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate)


def _mask_matches(text: Column, pattern: str) -> Column:
    """The text with as many blanks in place of each match."""
    blanks = transform(
        regexp_extract_all(text, lit(pattern), 0), lambda m: repeat(lit(" "), length(m))
    )
    return array_join(
        zip_with(
            split(text, pattern), blanks, lambda gap, blank: concat_ws("", gap, blank)
        ),
        "",
    )


def _find_rule_ranges(text: Column, rule: SecretRule, values_only: bool) -> Column:
    def value_length(match: Column) -> Column:
        return length(
            regexp_extract(match.text, rule.pattern, rule.group)
            if rule.group
            else match.text
        )

    def span(match: Column) -> Column:
        return _range(
            match.end - value_length(match) if values_only else match.start, match.end
        )

    return transform(
        F.filter(
            _find_matches(text, rule.pattern),
            lambda m: value_length(m) >= rule.min_length,
        ),
        span,
    )


def _find_high_entropy_ranges(run: Column, chars: CharacterClass) -> Column:
    """The stretches of a run of one class that are covered by windows of high entropy. Every window is in one piece."""
    overlapping = f"(?=(.{{{chars.window},{CHUNK_CHARACTERS + chars.window - 1}}})).{{1,{CHUNK_CHARACTERS}}}"
    pieces = regexp_extract_all(run, lit(overlapping), 1)
    return _merge_ranges(
        flatten(
            transform(
                pieces,
                lambda piece, n: _scan_entropy_windows(
                    piece, n * CHUNK_CHARACTERS, chars
                ),
            )
        )
    )


def _scan_entropy_windows(
    piece: Column, offset: Column, chars: CharacterClass
) -> Column:
    """The ranges that random windows cover in one piece of a run, which begins at ``offset``.

    With counts c in a window of w characters, the entropy is log2(w) - sum(c * log2(c)) / w. That sum, the crowding, is
    kept in fixed point, so that updates leave no rounding error behind. The counts are one byte per ASCII code. The
    window starts out full of a filler, and each step first judges the window before it and then moves on.
    """
    unit, window = 2**40, chars.window
    terms = [
        round(unit * count * math.log2(max(count, 1))) for count in range(window + 1)
    ]
    gains = array(
        *(lit(more - fewer).cast("long") for fewer, more in zip(terms, terms[1:]))
    )
    as_byte = array(*(lit(bytes([count])) for count in range(window + 1)))
    most_crowding = round(unit * window * (math.log2(window) - chars.min_bits))

    def state(
        counts: Column, crowding: Column, since: Column, ranges: Column
    ) -> Column:
        fields = {
            "counts": counts,
            "crowding": crowding,
            "since": since,
            "ranges": ranges,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def step(before: Column, move: Column) -> Column:
        def count(code: Column) -> Column:
            return F.ascii(substring(before.counts, code, 1).cast("string"))

        fewer = overlay(before.counts, as_byte[count(move.leaving) - 1], move.leaving)
        counts = overlay(fewer, as_byte[count(move.entering) + 1], move.entering)
        crowding = (
            before.crowding
            - gains[count(move.leaving) - 1]
            + gains[count(move.entering)]
        )
        is_random = (before.crowding <= most_crowding) & move.is_whole
        closed = array_append(
            before.ranges, _range(before.since, move.start - 1 + window)
        )
        return state(
            when(move.entering != move.leaving, counts).otherwise(before.counts),
            when(move.entering != move.leaving, crowding).otherwise(before.crowding),
            when(is_random, coalesce(before.since, move.start)),
            when(before.since.isNull() | is_random, before.ranges).otherwise(closed),
        )

    def moves_over(codes: Column) -> Column:
        def move(n: Column) -> Column:
            return struct(
                get(codes, n).alias("entering"),
                coalesce(get(codes, n - window), lit(_SENTINEL_CHAR_CODE)).alias(
                    "leaving"
                ),
                (offset + n - window).alias("start"),
                n.between(window, size(codes)).alias("is_whole"),
            )

        return transform(sequence(lit(0), size(codes) + 1), move)

    filler = lit(bytes(_SENTINEL_CHAR_CODE - 1) + bytes([window]))
    start = state(
        filler,
        lit(terms[window]).cast("long"),
        lit(None).cast("int"),
        array().cast(_RANGES_TYPE),
    )
    return aggregate(
        evaluate_once(transform(split(piece, ""), F.ascii), moves_over), start, step
    ).ranges


def _merge_ranges(ranges: Column) -> Column:
    """Ranges whose starts and ends both ascend, with those that overlap or touch as one."""

    def join(found: Column) -> Column:
        firsts = F.filter(
            found, lambda own, n: coalesce(get(found, n - 1).end < own.start, lit(True))
        )
        lasts = F.filter(
            found, lambda own, n: coalesce(own.end < get(found, n + 1).start, lit(True))
        )
        return zip_with(
            firsts, lasts, lambda first, last: _range(first.start, last.end)
        )

    return evaluate_once(ranges, join)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """The parts of a text before, between and after its spans.

    With starts and ends sorted apart, the text from the i-th end to the next start is uncovered if it is not empty.
    """

    def parts(pieces: Column) -> Column:
        def part(gap: Column) -> Column:
            first, last = (
                (place / CHUNK_CHARACTERS).cast("int") for place in (gap.start, gap.end)
            )
            around = array_join(F.slice(pieces, first + 1, last - first + 1), "")
            return substring(
                around, gap.start % CHUNK_CHARACTERS + 1, gap.end - gap.start
            )

        starts = concat(array(lit(0)), sort_array(spans.end))
        ends = concat(spans.start, array(length(text)))
        gaps = F.filter(
            zip_with(starts, ends, _range),
            lambda gap, place: (gap.start < gap.end)
            | (place == 0)
            | (place == size(spans)),
        )
        return transform(gaps, part)

    return evaluate_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARACTERS}}}"), 0), parts
    )


def _tag_ranges(ranges: Column, rank: int, shift: Column | int = 0) -> Column:
    def tag(found: Column) -> Column:
        start = found.start + shift
        end = found.end + shift
        return struct(start.alias("start"), lit(rank).alias("rank"), end.alias("end"))

    return transform(ranges, tag)


def _range(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
