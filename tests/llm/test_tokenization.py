"""Tests for the transducer against naive BPE and tiktoken, and for the stream decoder against bytes.decode."""

import os
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from cohortline.llm import bpe
from cohortline.llm.bpe import Transducer, Vocabulary
from cohortline.llm.pieces import SPLIT_PATTERN, StandardSplitter, split_by_pattern
from cohortline.llm.queries import RANK_FILE, token_round_trip
from cohortline.llm.tokenization import decode, encode, load_vocabulary
from cohortline.llm.utf8 import StreamDecoder
from cohortline.sources.tables import table_path
from tests.llm.samples import assert_rows, body, documents

BYTES = [bytes([byte]) for byte in range(256)]
TOY_VOCABULARY = Vocabulary.of(
    BYTES + b"aa ab bc aaa ca aaaa abc bb cab aab bcbc abab".split()
)
SPLITTER = StandardSplitter()
# Samples of every character class, followed by two synthetic bytes that are invalid UTF-8 on their own.
FRAGMENTS = [*map(str.encode, "' \n\u3000sreléД1!🙂"), b"\xc3", b"\xa9"]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def plainly_merged(data):
    parts = [bytes([byte]) for byte in data]
    ranks = {token: rank for rank, token in enumerate(TOY_VOCABULARY.tokens)}
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        rank, pos = min(merges)
        parts[pos : pos + 2] = [TOY_VOCABULARY.tokens[rank]]
    return [ranks[part] for part in parts]


def tokenize_pieces(transducer, pieces):
    packed = transducer.encode(pa.array(pieces, pa.large_binary()))
    return [np.frombuffer(tokens, np.int32).tolist() for tokens in packed.to_pylist()]


@given(st.lists(st.text("abc", max_size=40).map(str.encode)))
def test_transducer_matches_naive_bpe(pieces):
    assert tokenize_pieces(Transducer(TOY_VOCABULARY), pieces) == [
        *map(plainly_merged, pieces)
    ]


@pytest.mark.parametrize("symbols_per_run", [7, 500])
def test_short_runs_cache_eviction_and_hash_collisions_do_not_affect_tokens(
    monkeypatch, symbols_per_run
):
    for name, value in {
        "MAX_MOVES": 5,
        "SYMBOLS_PER_RUN": symbols_per_run,
        "_SLOT_BITS": 3,
    }.items():
        monkeypatch.setattr(bpe, name, value)
    rng = Random(0)
    transducer = Transducer(TOY_VOCABULARY)
    pieces = [
        bytes(rng.choices(b"abc", k=size))
        for size in [*rng.choices(range(12), k=300), 600, 0]
    ]
    assert tokenize_pieces(transducer, pieces) == [*map(plainly_merged, pieces)]
    assert len(transducer.moves) < 5 + symbols_per_run


def test_lookahead_does_not_grow_with_input_size(vocabulary):
    transducer = Transducer(vocabulary)
    for data in (
        b"a" * 50_000,
        b"-" * 50_000,
        b"ha" * 25_000,
        bytes(Random(1).choices(b"etaoin", k=50_000)),
    ):
        tokenize_pieces(transducer, [data])
    assert max(map(len, transducer.states)) < 3 * max(map(len, vocabulary.tokens))


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map(b"".join) | st.text().map(str.encode)
    )
)
def test_standard_splitter_matches_regex(texts):
    assert SPLITTER(texts) == split_by_pattern(texts, SPLIT_PATTERN)


def test_standard_splitter_matches_regex_on_all_short_texts():
    texts = [
        b"".join(parts)
        for size in range(5)
        for parts in product(FRAGMENTS, repeat=size)
    ]
    assert SPLITTER(texts).equals(split_by_pattern(texts, SPLIT_PATTERN))


def test_vocabulary_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not the merge"):
        Vocabulary.of([*BYTES, b"abc"])


@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff"),
            min_size=1,
        ).map(bytes)
    )
)
def test_stream_decoder_matches_builtin_decode(tokens):
    decoder = StreamDecoder(tokens)
    expected = b"".join(tokens).decode(errors="replace")
    assert (
        "".join(decoder.feed([token_id]) for token_id in range(len(tokens)))
        + decoder.finish()
        == expected
    )
    assert decoder.feed(range(len(tokens))) + decoder.finish() == expected


def test_stream_decoder_emits_character_on_final_byte():
    decoder = StreamDecoder(BYTES)
    assert [decoder.feed([byte]) for byte in "a€".encode()] == ["a", "", "", "€"]


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"\S+ ?|\s"], ids=["standard", "trailing spaces"]
)
def test_encoding_matches_tiktoken_on_edge_cases_and_unicode(
    spark, docs, vocabulary, pattern
):
    rng = Random(2)
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    alphabet = [
        *"ab's t\n\r\t\x1c\x85\xa0\u2003\u200b12½!éя漢字🙂",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(50)] + [
        "a".join(map(chr, range(0x800)))
    ]
    input_df = docs.unionByName(
        documents(spark, list(enumerate(texts))), allowMissingColumns=True
    )
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_rows = encode(input_df, vocabulary, pattern, round_trip=True).collect()
    assert len(encoded_rows) == input_df.count()
    for row in encoded_rows:
        assert row.token_ids == reference_encoder.encode_ordinary(
            row.text or ""
        ) and row.decoded == (row.text or "")
    assert encode(docs.filter("doc_id = -1"), vocabulary).collect() == []


def test_round_trip_query_returns_expected_digests_for_all_documents(
    spark, small_data, vocabulary
):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def build_expected_row(doc_id, text):
        ids = reference_encoder.encode_ordinary(text or "")
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(body(text)).hexdigest(),
        )

    docs = (
        spark.read.parquet(table_path(small_data, "documents"))
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        token_round_trip(spark, small_data), [build_expected_row(*row) for row in docs]
    )


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    encoded_df = spark.createDataFrame(
        [([97, None, -4, 999, 256, 0xC3],), (None,), ([],)], "token_ids ARRAY<INT>"
    )
    assert [row.decoded for row in decode(encoded_df, TOY_VOCABULARY).collect()] == [
        "a\ufffd\ufffd\ufffdaa\ufffd",
        "",
        "",
    ]
