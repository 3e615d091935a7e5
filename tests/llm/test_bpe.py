from __future__ import annotations

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldwise.llm import bpe, jobs
from foldwise.llm.bpe_automaton import MergeAutomaton, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    generate_text,
    read_documents,
    create_distributed_df,
    with_conflicting_columns,
)
from tests.support.tables import collect_tuples

FRAGMENTS = [
    *map(chr, range(0x250)),
    *["'s", "'LL", "'re", " ", "  ", "\n", "\r\n", "aaaa", "the"] * 30,
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"] * 30,
    *["\u0301", "\u00a0", "\u0085", "\u1680", "\u2003", "\u205f", "\u3000", "\u200b"]
    * 8,
    *["Σ", "中", "😀", "٣", "</w>"] * 8,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_codecs(request, tokenizer_file):
    tokenizer_json = Path(tokenizer_file).with_name(request.param).read_text("utf-8")
    return bpe.Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_codec_matches_reference(codec, reference, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert codec.decode(ids, offsets).to_pylist() == decoded


def expected_rows(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(
            ids, skip_special_tokens=False
        )


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(min(merged, 9)), rng.randrange(min(merged, 9)), merged)
        for merged in range(2, 40)
    ]
    automaton = MergeAutomaton(merges, 40)
    for _ in range(200):
        symbols = rng.choices([0, 1], k=rng.randint(0, 30))
        expected = bytes(symbols)
        for left, right, merged in merges:
            expected = expected.replace(bytes([left, right]), bytes([merged]))
        assert automaton.run(symbols) == list(expected)


def test_codec_matches_reference_on_edge_cases(both_codecs):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(8000)]
    assert_codec_matches_reference(
        *both_codecs, [*texts, "a" * 100_001, "!" * 5000 + " " * 5000]
    )


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(), max_size=4))
def test_codec_matches_reference_on_arbitrary_text(both_codecs, texts):
    assert_codec_matches_reference(*both_codecs, texts)


def test_codec_matches_reference_when_cache_is_full(both_codecs, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_MEMO_BYTES", 3000)
    for seed in range(6):
        assert_codec_matches_reference(
            *both_codecs, [generate_text(50, seed), generate_text(50, seed + 1)]
        )


def test_dataframe_round_trip(spark, tokenizer_file, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "twice"),
        (7, "twice"),
        (None, generate_text(100_000, 1)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = sorted(expected_rows(tokenizer, rows), key=repr)
    assert collect_tuples(bpe.encode_and_decode(docs_df, tokenizer_file)) == expected
    assert collect_tuples(
        bpe.decode(bpe.encode(docs_df, tokenizer_file), tokenizer_file)
    ) == [(r[0], r[3]) for r in expected]
    assert bpe.encode_and_decode(documents(spark, []), tokenizer_file).count() == 0


def test_decode_skips_unknown_ids_and_treats_null_as_empty(
    spark, tokenizer_file, tokenizer
):
    tokens_df = create_distributed_df(
        spark,
        [(1, None), (2, np.array([5, 10**6, 6], "<u4").tobytes())],
        "doc_id int, token_ids binary",
    )
    assert collect_tuples(bpe.decode(tokens_df, tokenizer_file)) == [
        (1, ""),
        (2, tokenizer.decode([5, 10**6, 6])),
    ]


def test_rejects_unsupported_tokenizers(tokenizer_file):
    config = json.loads(Path(tokenizer_file).read_text("utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(json.dumps(config))
    with pytest.raises(ValueError, match="one merge"):
        MergeAutomaton([(0, 3, 2), (0, 1, 3)], 4)


def test_job_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    rows = expected_rows(tokenizer, read_documents(corpus_dir))
    expected = [
        (doc_id, n_tokens, digest(ids), digest(text))
        for doc_id, n_tokens, ids, text in rows
    ]
    assert collect_tuples(jobs.document_tokens(spark, corpus_dir)) == sorted(
        expected, key=repr
    )
