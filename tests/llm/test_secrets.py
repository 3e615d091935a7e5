from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

from foldwise.llm import jobs
from foldwise.llm.secrets import (
    ALLOW_LIST,
    CLASSES,
    CHUNK_CHARACTERS,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    digest,
    documents,
    get_physical_plan,
    read_documents,
    with_conflicting_columns,
)
from tests.support.tables import collect_tuples

# All credentials in this file are fake test values.
RANDOM_KEY = "q7Zp2LmX9vRt4KcW8yBn3HdF6sJg1TaE5uVo0Ni"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}"
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def expected_spans(text: str | None, values_only: bool = False) -> list[tuple]:
    text = text or ""
    spans = [
        (kind, *match.span(group if values_only else 0))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    allow_pattern = "|".join(ALLOW_LIST).replace(r"\p{XDigit}", "[0-9a-fA-F]")
    text = re.sub(
        CANDIDATE_PATTERN,
        lambda candidate: re.sub(
            allow_pattern, lambda allowed: " " * len(allowed[0]), candidate[0]
        ),
        text,
    )
    candidates = list(re.finditer(CANDIDATE_PATTERN, text))
    for char_class in CLASSES:
        mask = bytearray(len(text))
        for start in (
            start
            for candidate in candidates
            for start in range(
                candidate.start(), candidate.end() - char_class.window + 1
            )
        ):
            window = text[start : start + char_class.window]
            if (
                set(window) <= set(char_class.alphabet)
                and entropy(window) >= char_class.min_bits
            ):
                mask[start : start + char_class.window] = b"x" * char_class.window
        spans += [
            (char_class.kind, *match.span()) for match in re.finditer(b"x+", mask)
        ]
    return sorted(spans, key=lambda span: span[1])


def expected_redaction(text: str | None) -> str | None:
    redacted_positions = {
        position
        for _, start, end in expected_spans(text, values_only=True)
        for position in range(start, end)
    }
    return text and "".join(
        "#" * (i - 1 not in redacted_positions) if i in redacted_positions else char
        for i, char in enumerate(text)
    )


def make_noisy_texts() -> list[str | None]:
    rng = random.Random(0)
    fixed_fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "AKIA",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "ab",
        "example",
    ]

    def make_fragment() -> str:
        alphabet = rng.choice(
            [*(char_class.alphabet for char_class in CLASSES), "0123456789abcdef"]
        )
        return (
            "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
            if rng.random() < 0.3
            else rng.choice(fixed_fragments)
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(1, 25))) for _ in range(500)
    ]
    long_texts = [
        "é token=abcdef " * 20_000,
        RANDOM_KEY + "a" * 30_000 + RANDOM_KEY * 100,
    ]
    long_texts += [
        "a" * (CHUNK_CHARACTERS - shift) + RANDOM_KEY
        for shift in (0, 1, 11, 12, 27, 28, 39)
    ]
    return [*texts, *EDGE_CASE_TEXTS, *long_texts, "secret=token: abcdefgh", RANDOM_KEY]


def test_spans_match_brute_force_sliding_window_scan(spark):
    rows = list(enumerate(make_noisy_texts()))
    spans_by_id = dict(
        find_secrets(with_conflicting_columns(documents(spark, rows)))
        .select("doc_id", "secrets")
        .collect()
    )
    for doc_id, text in rows:
        assert [tuple(span) for span in spans_by_id[doc_id]] == expected_spans(text)
    assert {span.kind for spans in spans_by_id.values() for span in spans} == {
        *SECRET_PATTERNS,
        *(c.kind for c in CLASSES),
    }


def test_redaction_replaces_only_secret_spans(spark):
    rows = [*enumerate(make_noisy_texts()), *[(None, "token=abcdef")] * 2]
    redacted_df = redact_secrets(
        with_conflicting_columns(documents(spark, rows)), marker="#"
    )
    expected = [
        (doc_id, expected_redaction(text), *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in rows
    ]
    assert collect_tuples(redacted_df) == sorted(expected, key=repr)
    assert redact_secrets(documents(spark, [])).count() == 0


def test_allow_list_suppresses_entropy_matches_but_not_rule_matches(spark):
    benign_text = "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean docs/getting-started/index"
    docs = documents(
        spark,
        enumerate(
            [
                RANDOM_KEY,
                f"sha256-{RANDOM_KEY}",
                f"token: EXAMPLE{RANDOM_KEY}",
                benign_text,
            ]
        ),
    )

    def collect_secret_kinds(scanner: SecretScanner) -> list[list[str]]:
        return [
            row[0]
            for row in find_secrets(docs, scanner).select("secrets.kind").collect()
        ]

    assert collect_secret_kinds(SecretScanner()) == [
        ["entropy_base64"],
        [],
        ["assign"],
        [],
    ]
    assert collect_secret_kinds(SecretScanner(rules=(), allow_list=())) == [
        ["entropy_base64"]
    ] * 3 + [[]]


def test_allow_listed_word_does_not_suppress_adjacent_key(spark):
    text = f"https://host/examples/v1/{RANDOM_KEY}"
    ((kind, start, end),) = find_secrets(documents(spark, [(1, text)])).first().secrets
    assert (
        kind == "entropy_base64"
        and RANDOM_KEY in text[start:end]
        and "example" not in text[start:end]
    )


def test_large_base64_blob_is_fully_scanned(spark):
    rng = random.Random(0)
    blob = base64.b64encode(
        b"".join(rng.randbytes(150) + bytes(60) for _ in range(4000))
    ).decode()
    spans = (
        find_secrets(documents(spark, [(1, blob)]), SecretScanner(rules=()))
        .first()
        .secrets
    )
    # Each 280-character block has 200 random characters followed by 80 identical ones.
    assert {(span.start + 20) // 280 for span in spans} == set(range(4000))
    assert max(span.end - span.start for span in spans) < 240
    assert find_secrets(documents(spark, [])).isEmpty()


def test_decimal_digits_are_not_flagged_as_high_entropy(spark):
    docs = documents(spark, [(1, "31415926535897932384626433832795028841971")])
    assert find_secrets(docs, SecretScanner(rules=())).first().secrets == []


def test_job_matches_reference_implementation_without_shuffle(spark, corpus_dir):
    def build_expected_row(doc_id, text) -> tuple:
        spans = [
            (kind, f"{kind}:{start}:{end}") for kind, start, end in expected_spans(text)
        ]
        counts = Counter(kind for kind, _ in spans)
        rule_matches = ",".join(
            label for kind, label in spans if kind in SECRET_PATTERNS
        )
        return (
            doc_id,
            *(counts[kind] for kind in SECRET_PATTERNS),
            digest(rule_matches),
            ",".join(label for _, label in spans),
        )

    result_df = jobs.document_secrets(spark, corpus_dir)
    assert collect_tuples(result_df) == sorted(
        (build_expected_row(*row) for row in read_documents(corpus_dir)), key=repr
    )
    assert_native_plan(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
