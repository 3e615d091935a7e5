"""String cleaning, label formatting and word tokenization."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat_ws,
    format_string,
    get,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

from foldwise.functions.sql import as_column, quote, text

# Matches a word: letters and decimal digits, with single apostrophes allowed inside.
# Possessive quantifiers prevent the JVM regex engine from recursing on very long words.
WORD_PATTERN = r"[\p{L}\p{Nd}]++(?:'[\p{L}\p{Nd}]++)*+"
MISSING_LABEL = "(missing)"


def normalise_whitespace(column: Column | str) -> Column:
    """Trim a string and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(as_column(column), r"\s+", " "))


def title_case(column: Column | str) -> Column:
    """Normalise whitespace and capitalise each word, so that variants of the same category compare equal."""
    return initcap(normalise_whitespace(column))


def snake_case(column: Column | str) -> Column:
    """Convert a string to snake case, splitting words at case changes and punctuation."""
    spaced = regexp_replace(
        as_column(column), r"(?<=\p{Ll})(?=\p{Lu})|[^\p{L}\p{N}]+", " "
    )
    return replace(lower(trim(spaced)), lit(" "), lit("_"))


def extract_words_sql(column_name: str) -> str:
    """Build SQL that extracts the words of a string column, preserving order and case."""
    return f"regexp_extract_all({quote(column_name)}, {text(WORD_PATTERN)}, 0)"


def words(column_name: str) -> str:
    """Build SQL that extracts the lowercased words of a string column, preserving order."""
    return f"transform({extract_words_sql(column_name)}, word -> lower(word))"


def piece(column: Column | str, index: int) -> Column:
    """Split a string on anything but ASCII letters and digits, and return the part at the 0-based ``index``."""
    return get(split(as_column(column), "[^A-Za-z0-9]+"), index)


def replace_first(column: Column | str, pattern: str, replacement: str = "") -> Column:
    """Replace only the first match of a regex with a literal string."""
    value = as_column(column)
    anchored_pattern = f"(?s)^(?<before>.*?)(?:{pattern})"
    return regexp_replace(
        value, anchored_pattern, "${before}" + re.sub(r"([\\$])", r"\\\1", replacement)
    )


def label(
    *columns: Column | str, separator: str = " ", null_label: str = MISSING_LABEL
) -> Column:
    """Concatenate columns into one string, substituting ``null_label`` for nulls."""
    return concat_ws(
        separator,
        *(coalesce(as_column(c).cast("string"), lit(null_label)) for c in columns),
    )


def format_percent(column: Column | str, decimals: int = 0) -> Column:
    """Format a fraction as a percentage string."""
    fraction = as_column(column).cast("double")
    return when(
        fraction.isNotNull(),
        format_string(f"%.{decimals}f%%", bround(fraction * 100, decimals)),
    )


def clean_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Convert column names to snake case, adding a numeric suffix on collisions with each other or ``taken``."""
    used_names = {name.lower() for name in taken}
    cleaned_names = []
    for name in names:
        spaced = "".join(
            " " + b if a.islower() and b.isupper() else b
            for a, b in zip(" " + name, name)
        )
        unique_name = base_name = (
            "_".join(re.findall(r"[^\W_]+", spaced)).lower() or "x"
        )
        suffix = 1
        while unique_name in used_names:
            suffix += 1
            unique_name = f"{base_name}_{suffix}"
        used_names.add(unique_name)
        cleaned_names.append(unique_name)
    return cleaned_names
