from __future__ import annotations

import base64
import codecs
import hashlib
import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import byte_bpe, jobs
from foldwise.llm.batches import get_text_buffers
from foldwise.llm.bpe_transducer import MergeTable, BpeTransducer
from foldwise.llm.text_pieces import SPLIT_PATTERN, pretokenize
from foldwise.llm.utf8_stream import Utf8Stream
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_documents,
    create_distributed_df,
    with_conflicting_columns,
)
from tests.support.tables import collect_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARACTERS = "''  \n\tstrevmldS1½.!é中😀\u00a0\u2003\u0085\x1c"
EDGE_CASE_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"


@pytest.fixture(scope="module")
def rank_file() -> str:
    return jobs.get_default_tokenizer_path(jobs.RANK_FILE_NAME)


@pytest.fixture(scope="module")
def merges(rank_file) -> MergeTable:
    return MergeTable.parse(Path(rank_file).read_bytes())


@pytest.fixture(scope="module")
def codec(merges) -> byte_bpe.ByteCodec:
    return byte_bpe.ByteCodec(merges)


@pytest.fixture(scope="module")
def library(rank_file) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def build_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def run_transducer(transducer: BpeTransducer, pieces: list[str]) -> list[list[int]]:
    ids, offsets = transducer.encode(*get_text_buffers(pa.array(pieces)))
    return [piece_ids.tolist() for piece_ids in np.split(ids, offsets[1:-1])]


def make_random_ranks(rng: random.Random, n_merges: int) -> dict[bytes, int]:
    """Generate a random BPE vocabulary, using only two letters to maximise overlapping and conflicting merges."""
    ranks = dict(BYTE_RANKS)
    while len(ranks) < 256 + n_merges:
        encoding = build_tiktoken_encoding(ranks)
        tokens = encoding.encode_ordinary(
            "".join(rng.choices("ab", k=rng.randint(2, 8)))
        )
        if len(tokens) == 2:
            ranks[encoding.decode_bytes(tokens)] = len(ranks)
    return ranks


@pytest.mark.parametrize("seed", range(6))
def test_transducer_matches_tiktoken_on_all_short_words(seed):
    ranks = make_random_ranks(random.Random(seed), 14)
    words = [
        "".join(letters)
        for length in range(11)
        for letters in product("ab", repeat=length)
    ]
    assert run_transducer(BpeTransducer(MergeTable.of(ranks)), words) == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, words)
    )


def test_transducer_builds_states_lazily_with_bounded_output_delay(merges, library):
    transducer = BpeTransducer(merges)
    assert transducer.n_states == 1
    run_transducer(transducer, ["a" * 500, "ab" * 500, "=" * 500])
    n_states = transducer.n_states
    max_delay = transducer.longest_delay
    long_pieces = ["a" * 50_001, "ab" * 20_000, "=" * 30_003]
    assert run_transducer(transducer, long_pieces) == list(
        map(library.encode_ordinary, long_pieces)
    )
    assert (transducer.n_states, transducer.longest_delay) == (n_states, max_delay)
    assert max_delay < 10


def test_state_eviction_mid_piece_does_not_change_output(merges, library):
    rng = random.Random(1)
    pieces = [
        "".join(rng.choices("etaoinsé中", k=length)) for length in [3000, *range(1, 60)]
    ]
    transducer = BpeTransducer(merges, max_arcs=50, window=400)
    assert run_transducer(transducer, pieces) == list(
        map(library.encode_ordinary, pieces)
    )
    assert transducer.n_states < 500


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, BYTE_RANKS | {b"abc": 256}, BYTE_RANKS | {b"abc": 256, b"ab": 257}],
)
def test_rejects_ranks_not_derivable_from_merges(ranks):
    with pytest.raises(ValueError):
        MergeTable.of(ranks)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text(st.sampled_from(EDGE_CASE_CHARACTERS), max_size=12), max_size=12)
)
def test_pretokenize_matches_split_regex(texts):
    pieces, offsets = pretokenize(pa.array(texts, pa.string()))
    actual = pa.LargeListArray.from_arrays(
        offsets, pieces.cast(pa.large_string())
    ).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points():
    # Each byte merges with a following 'a', '1' or '!', so the token ids reveal which of them shares a character's piece.
    pairs = (
        bytes([byte]) + suffix for byte in range(256) for suffix in (b"a", b"1", b"!")
    )
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, start=256)}
    code_points = (
        cp
        for cp in [*range(0x34000), *range(0xE0000, 0xE0200)]
        if not 0xD800 <= cp < 0xE000
    )
    text = "".join("{0}a{0}1{0}!".format(chr(cp)) for cp in code_points)
    actual = byte_bpe.ByteCodec(MergeTable.of(ranks)).encode(pa.array([text]))
    assert np.array_equal(
        np.frombuffer(actual[0].as_py(), "<u4"),
        build_tiktoken_encoding(ranks).encode_ordinary(text),
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text() | st.text(st.sampled_from(EDGE_CASE_CHARACTERS)), max_size=30)
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [packed(library.encode_ordinary(text)) for text in texts]
    assert codec.decode(ids, ids_per_step=7).to_pylist() == texts


def test_custom_split_pattern(merges):
    pattern = r"\p{N}{1,3}|(\p{L})+|\s+"
    texts = ["", "Prices rose by 1234567 in 2020, to everyone's surprise."]
    expected = build_tiktoken_encoding(
        {token: rank for rank, token in merges.labels.items()}, pattern
    ).encode_ordinary_batch(texts)
    assert byte_bpe.ByteCodec(merges, pattern).encode(
        pa.array(texts)
    ).to_pylist() == list(map(packed, expected))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_BYTES), max_size=5)))
def test_utf8_stream_matches_incremental_decoder(chunks):
    stream, emitted = Utf8Stream(), b""
    for n_chunks, chunk in enumerate(chunks, start=1):
        emitted += stream.feed(np.array(chunk, np.uint8), np.zeros(0, int))[0].tobytes()
        expected_prefix = codecs.getincrementaldecoder("utf-8")("replace").decode(
            bytes(sum(chunks[:n_chunks], []))
        )
        # Python's decoder reads one more byte before rejecting the start of an encoded surrogate.
        assert emitted.decode() in (expected_prefix, expected_prefix + "\ufffd\ufffd")
    flushed, end_offsets = stream.feed(np.zeros(0, np.uint8), np.zeros(1, int))
    assert (emitted + flushed.tobytes()).decode() == bytes(sum(chunks, [])).decode(
        errors="replace"
    )
    assert end_offsets.tolist() == [len(flushed)]


@pytest.mark.parametrize("ids_per_step", [1, 3, 1000])
def test_decode_matches_tiktoken_on_partial_utf8_sequences(
    codec, library, ids_per_step
):
    rng = random.Random(2)
    tokens = library.encode_ordinary("😀𝔘ꙮ龘 é a")
    rows = [rng.choices(tokens, k=rng.randrange(6)) for _ in range(150)]
    assert codec.decode(pa.array(map(packed, rows)), ids_per_step).to_pylist() == list(
        map(library.decode, rows)
    )


def test_round_trip_handles_edge_case_rows(spark, rank_file, library):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "long words, " * 400_000, "x" * 150_000]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "one")]
    result_df = byte_bpe.round_trip(
        with_conflicting_columns(documents(spark, rows)), rank_file
    )
    ids = [library.encode_ordinary(text or "") for _, text in rows]
    expected = [
        (doc_id, len(token_ids), packed(token_ids), text or "")
        for (doc_id, text), token_ids in zip(rows, ids)
    ]
    assert result_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded"]
    assert collect_tuples(result_df) == sorted(expected, key=repr)


def test_handles_malformed_text_unknown_ids_and_empty_input(spark, rank_file, library):
    malformed_df = create_distributed_df(
        spark, [(1, b"a\xffb")], "doc_id long, text binary"
    )
    assert byte_bpe.round_trip(malformed_df, rank_file).first().decoded == "a\ufffdb"
    rows = [(1, None), (2, packed([*library.encode_ordinary("hi"), 2**31]))]
    decoded_df = byte_bpe.decode(
        create_distributed_df(spark, rows, "doc_id long, token_ids binary"), rank_file
    )
    assert collect_tuples(decoded_df) == [(1, ""), (2, "hi")]
    assert not byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), rank_file), rank_file
    ).collect()


def test_job_matches_tiktoken(spark, corpus_dir, library):
    expected = []
    for doc_id, text in read_documents(corpus_dir):
        ids = library.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), library.decode_bytes(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_tuples(jobs.document_byte_tokens(spark, corpus_dir)) == sorted(
        expected, key=repr
    )
