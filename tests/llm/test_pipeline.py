"""End-to-end tests for each corpus pipeline stage, and for the tokenization jobs' digests."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from featureworks.llm import queries
from featureworks.llm.byte_pairs import BytePairCodec, PairMerger
from featureworks.llm.tokenization import tokenizer_file
from featureworks.queries.tables import table
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.texts import generate_text

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def decode_token_ids(result_df):
    codec = BytePairCodec(tokenizer_file(queries.MULTILINGUAL_RANKS))
    return result_df.select("doc_id", codec.decode("ids").cast("string"), "round_trips")


@pytest.mark.parametrize("filled", [True, False], ids=["planted cases", "empty"])
def test_pipeline_applies_every_stage(spark, documents, make, tmp_path, filled):
    # The toxic word and the email address are synthetic.
    clean = {i: generate_text(i, 120) for i in range(60)} | {
        60: None,
        61: "",
        62: "x" * 50_000,
    }
    toxic = {i: generate_text(i, 120) + " grumpfzag" for i in range(100, 120)}
    duplicates = {
        200: clean[1],
        201: clean[2] + " more",
        202: toxic[100].removesuffix(" grumpfzag"),
    }
    contaminated = {300: f"{generate_text(300, 50)} {generate_text('item', 20)}"}
    with_pii = {400: generate_text(400, 50) + " jo@mail.example.com"}
    texts = clean | toxic | duplicates | contaminated | with_pii if filled else {}
    tables = {
        "documents": documents(
            [(*row, None, "web", None) for row in texts.items()], CORPUS_SCHEMA
        ),
        "labels": make(
            "doc_id long, toxic int", *((i, int(i in toxic)) for i in texts if i < 115)
        ),
        "benchmark": make("item_id long, text string", (1, generate_text("item", 20))),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    # Document 202 is retained because its toxic near-duplicate is filtered out before deduplication.
    retained = (
        clean | {202: duplicates[202], 400: generate_text(400, 50) + " [EMAIL]"}
        if filled
        else {}
    )
    expected = [(doc_id, text or "", True) for doc_id, text in retained.items()]
    assert_rows_equal(
        decode_token_ids(corpus_pipeline.run(spark, str(tmp_path))), expected
    )


def test_token_digests_match_full_text_tokenization(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.ENGLISH_TOKENIZER)))
    merger = PairMerger(tokenizer_file(queries.MULTILINGUAL_RANKS).read_bytes())
    expected_file_rows = []
    expected_bpe_rows = []
    start = 0
    for doc_id, text in collect_sorted_rows(
        table(spark, tiny_dir, "documents").select("doc_id", "text")
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected_file_rows.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
        ids = merger([text.encode()])[0].tolist()
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), text)
        )
        expected_bpe_rows.append((doc_id, len(ids), *digests))
    assert_rows_equal(
        queries.token_file_round_trip(spark, tiny_dir), expected_file_rows
    )
    assert_rows_equal(queries.byte_pair_round_trip(spark, tiny_dir), expected_bpe_rows)
