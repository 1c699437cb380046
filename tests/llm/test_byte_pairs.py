"""Tests for byte-level BPE, using tiktoken as the reference."""

import base64
import random
import sys
from unicodedata import category

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, PairMerger
from featureworks.llm.queries import MULTILINGUAL_RANKS
from featureworks.llm.tokenization import tokenizer_file
from tests.compare import assert_rows_equal
from tests.llm.texts import make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def library(path):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def merger(path):
    return PairMerger(path.read_bytes())


@settings(deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs"])) | st.text("aab .\n'sé1"))
@pytest.mark.parametrize("copies", [1, 30], ids=["one by one", "in lockstep"])
def test_sequential_and_vectorized_merges_match_tiktoken(merger, library, copies, text):
    ids, lengths = merger([text.encode()] * copies)
    expected = library.encode_ordinary(text)
    assert ids.tolist() == expected * copies and (lengths == len(expected)).all()


def test_splitting_new_unicode_letters_and_numbers_matches_tiktoken(merger, library):
    unassigned = (
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if category(chr(codepoint)) == "Cn"
    )
    new_characters = regex.findall(r"[\p{L}\p{N}]", "".join(unassigned))
    texts = [f"a{character}'s 1{character}'ll" for character in new_characters]
    ids, _ = merger([text.encode() for text in texts])
    assert ids.tolist() == [
        token for text in texts for token in library.encode_ordinary(text)
    ]


def test_leftmost_pair_merges_first_on_ties():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa"]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    merger = PairMerger(b"\n".join(lines))
    for copies in (1, 30):
        assert (merger([b"aaaaa"] * copies)[0] == np.tile([256, 256, 97], copies)).all()


def test_document_encoding_matches_tiktoken_and_round_trips(documents, path, library):
    rng = random.Random(0)
    fragments = [*"  \n\t\u00a0\u2003\u3000\x85\x1c", "a", "é", "'s", "1"]
    whitespace_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(3000)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *whitespace_texts,
                generate_text(0, 5000),
                generate_text(1, 3000).replace(" ", ""),
            ]
        ),
    ]
    codec = BytePairCodec(path)
    result_df = codec.encode(documents(rows)).select(
        "doc_id", "ids", codec.decode("ids")
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_rows_equal(
        result_df,
        [(i, library.encode_ordinary(text), text.encode()) for i, text in texts],
    )
    assert_rows_equal(
        codec.round_trip(documents(rows)).select("doc_id", "ids", "decoded"), result_df
    )
    assert codec.encode(documents([])).isEmpty()


def test_invalid_utf8_encodes_as_replacement_character(spark, path, library):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert BytePairCodec(path).encode(
        invalid_df
    ).first().ids == library.encode_ordinary("a\ufffdb")


def test_null_and_unknown_ids_decode_to_null(make, path):
    id_lists = [[], [0], None, [0, None], [-1], [50_256], [2**31 - 1]]
    ids_df = make("row int, ids array<int>", *enumerate(id_lists))
    decoded_df = ids_df.select("row", BytePairCodec(path).decode("ids"))
    assert_rows_equal(decoded_df, enumerate([b"", b"!", *[None] * 5]))
