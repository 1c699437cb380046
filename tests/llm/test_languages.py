"""Tests for language mixtures: proportion estimates, language selection and held-out accuracy."""

import numpy as np
import pytest

from featureworks.llm.languages import (
    WordLikelihoods,
    LanguageModel,
    estimate_proportions,
)
from featureworks.llm.queries import language_mixtures
from featureworks.queries.tables import table
from featureworks.runtime.limits import BROADCAST_BYTES
from tests.compare import assert_rows_equal
from tests.llm.texts import make_edge_case_rows, generate_text

DOCUMENTS_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"

# Syllables for three synthetic languages, with one syllable shared by all.
SYLLABLES = {"aa": "ka ri to na de", "bb": "sch ein ung ö de", "cc": "ов ни ка ть de"}


def generate_multilingual_text(seed, **word_counts):
    return " ".join(
        generate_text(seed, count, SYLLABLES[lang])
        for lang, count in word_counts.items()
    )


@pytest.fixture
def training(documents):
    rows = [
        (i, generate_multilingual_text(i, **{lang: 200}), lang)
        for i, lang in enumerate([*SYLLABLES] * 5)
    ]
    invalid_rows = [
        (20, generate_multilingual_text(0, aa=500), None),
        (21, None, "aa"),
        (22, "123", "numbers"),
    ]
    return documents(rows + invalid_rows, DOCUMENTS_WITH_LANG_SCHEMA)


def test_detects_languages_and_proportions_ignoring_single_foreign_word(
    documents, training
):
    mixtures = [
        {"bb": 80},
        {"aa": 210, "cc": 90},
        {"cc": 150, "bb": 100, "aa": 50},
        {"aa": 20_000, "bb": 400},
    ]
    texts = [
        *(generate_multilingual_text("new", **mix) for mix in mixtures),
        generate_multilingual_text("new", cc=99) + " schein",
    ]
    result_df = (
        LanguageModel.fit(training)
        .transform(documents(enumerate(texts)))
        .orderBy("doc_id")
    )
    for row, mix in zip(result_df.collect(), [*mixtures, {"cc": 1}], strict=True):
        assert [entry.lang for entry in row.languages] == list(mix)
        expected_shares = np.array(list(mix.values())) / sum(mix.values())
        assert [entry.share for entry in row.languages] == pytest.approx(
            expected_shares, abs=0.03
        )
        assert (row.lang_pred, row.score) == tuple(row.languages[0]) and row[
            "a.b"
        ] == "extra"


def test_expectation_maximisation_matches_grid_search():
    rng = np.random.default_rng(0)
    likelihoods = WordLikelihoods(
        rng.random((60, 2)) ** 4, rng.integers(1, 5, 60), np.array([45, 15])
    )
    grid = np.linspace(0, 1, 1001)
    log_likelihoods = [
        likelihoods.log_likelihood(np.array([[share, 1 - share]] * 2)) for share in grid
    ]
    proportions = estimate_proportions(likelihoods, np.full((2, 2), 0.5))
    assert proportions[:, 0] == pytest.approx(
        grid[np.argmax(log_likelihoods, axis=0)], abs=0.002
    )


def test_only_texts_without_letters_are_undetermined(documents, training):
    model = LanguageModel.fit(training)
    assert model.languages == tuple(SYLLABLES)
    predictions = model.transform(documents(make_edge_case_rows())).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letters else ["und"])
        assert 0 < row.score <= 1 if has_letters else row.score == 0


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(documents):
    same_text_df = documents(
        [(1, "same text", "zz"), (2, "same text", "yy")], DOCUMENTS_WITH_LANG_SCHEMA
    )
    assert_rows_equal(
        LanguageModel.fit(same_text_df).transform(same_text_df).select("lang_pred"),
        [("yy",)] * 2,
    )
    empty_model = LanguageModel.fit(same_text_df.limit(0))
    assert_rows_equal(
        empty_model.transform(same_text_df).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert empty_model.transform(same_text_df.limit(0)).isEmpty()


def test_rejects_model_exceeding_broadcast_limit(training, set_limit):
    set_limit(BROADCAST_BYTES, 4096)
    with pytest.raises(ValueError, match="only 2 languages"):
        LanguageModel.fit(training, buckets=1024)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels_df = table(spark, sample_dir, "documents").select("doc_id", "lang")
    result_pdf = (
        language_mixtures(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        len(result_pdf) > 200
        and (result_pdf.lang_pred == result_pdf.lang).mean() > 0.99
    )
