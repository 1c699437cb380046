"""Test directly addressable codes, and check token files against the tokenizers library."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from featureworks.llm.direct_codes import DirectCodes
from featureworks.llm.queries import ENGLISH_TOKENIZER
from featureworks.llm.token_files import TokenFiles
from featureworks.llm.tokenization import (
    token_ids_column,
    build_tokenizers_encoder,
    tokenizer_file,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.texts import make_edge_case_rows, generate_text


def encode_texts(texts, tokenizer_name=ENGLISH_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def encode(spark):
    return build_tokenizers_encoder(spark, tokenizer_file(ENGLISH_TOKENIZER))


@settings(deadline=None, max_examples=60)
@given(
    size=st.sampled_from([0, 1, 63, 64, 511, 512, 513, 1024, 3000]),
    widths=st.sampled_from([(8, 4, 4, 8, 8), (8,) * 4, (1, 2, 1, 4, 8, 8, 8)]),
    seed=st.integers(0, 1000),
)
def test_codes_support_random_access_and_range_reads(size, widths, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(2**32, size=size) >> rng.integers(33, size=size)
    serialized = b"".join(
        part.tobytes() for part in DirectCodes.encode(values, widths).parts()
    )
    codes = DirectCodes.view(np.frombuffer(serialized, np.uint8))
    positions = rng.permutation(size)
    assert (codes.take(positions) == values[positions]).all()
    for start, stop in [(0, size), sorted(rng.integers(size + 1, size=2))]:
        assert codes.span(start, stop).tolist() == values[start:stop].tolist()


def test_codes_compress_small_values_and_reject_overflow():
    codes = DirectCodes.encode(np.arange(100_000) % 300)
    assert [level.size for level in codes.levels] == [100_000, 14_652]
    assert sum(part.nbytes for part in codes.parts()) < 1.3 * 100_000
    with pytest.raises(ValueError, match="more than 12 bits"):
        DirectCodes.encode(np.array([4096]), (8, 4))


def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, documents, make, encode, tmp_path
):
    rows = [
        *((i * 7 % 60, generate_text(i, i * 5)) for i in range(60)),
        *make_edge_case_rows(),
    ]
    files = TokenFiles.write(
        documents(rows), f"{tmp_path}/tokens", encode, file_tokens=1000
    )
    stored_rows = sorted(files.documents().collect(), key=lambda row: row.start)

    expected = [
        (doc_id, [*ids, 0])
        for (doc_id, _), ids in zip(rows, encode_texts(t for _, t in rows))
    ]
    assert_rows_equal(files.documents().select("doc_id", "ids"), expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    offsets = list(accumulate((len(row.ids) for row in stored_rows), initial=0))
    assert [(row.start, row.n_tokens) for row in stored_rows] == list(
        zip(offsets, np.diff(offsets))
    )

    stream = [token for row in stored_rows for token in row.ids]
    valid_positions = [*range(0, len(stream), 37), len(stream) - 1, 37]
    positions_df = make(
        "position long", *zip([*valid_positions, -1, len(stream), None])
    )
    assert_rows_equal(
        TokenFiles(spark, files.path).tokens_at(positions_df),
        [(p, stream[p]) for p in valid_positions],
    )
    packed_rows = collect_sorted_rows(
        files.documents(packed=True).select("start", "ids")
    )
    assert b"".join(ids for _, ids in packed_rows) == np.array(stream, "<u4").tobytes()


def test_task_retry_is_idempotent_and_truncated_file_raises(
    documents, encode, tmp_path
):
    def flaky_encode(texts):
        if TaskContext.get().attemptNumber() == 0 and texts[0].as_py() == "last":
            raise RuntimeError("a made-up failure after the first file")
        return encode(texts)

    docs_df = documents([(1, "word " * 500_000), (2, "last")])
    files = TokenFiles.write(
        docs_df, f"{tmp_path}/tokens", flaky_encode, file_tokens=1000
    )
    assert_rows_equal(files.documents().drop("ids"), [(1, 0, 500_002), (2, 500_002, 2)])
    with pytest.raises(FileExistsError):
        TokenFiles.write(docs_df, files.path, encode)

    truncated_path = tmp_path / "tokens" / files.index.first().file
    truncated_path.write_bytes(truncated_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="not the token file"):
        files.documents().collect()


def test_empty_input_produces_empty_token_stream(documents, encode, tmp_path):
    assert (
        TokenFiles.write(documents([]), f"{tmp_path}/tokens", encode)
        .documents()
        .isEmpty()
    )


def test_non_byte_level_tokenizer_receives_unsplit_texts(spark, documents):
    tokenizer_name = "word_bpe_49k.json"
    rows = make_edge_case_rows()
    ids_col = token_ids_column(
        build_tokenizers_encoder(spark, tokenizer_file(tokenizer_name))
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        encode_texts((text for _, text in rows), tokenizer_name),
    )
    assert_rows_equal(documents(rows).select("doc_id", ids_col), expected)
