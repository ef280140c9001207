"""Tests for language identification accuracy on held-out data. The toy languages are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from clicktide.llm import language_id, queries
from clicktide.llm.language_id import fit_language_model, identify_languages
from clicktide.llm.learning import sample_labelled_docs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import make_df

LABELLED_SCHEMA = "doc_id bigint, lang string, text string"

# Three closely related languages that differ in one syllable, one alone in its family, and one with no known family.
SYLLABLES = {
    "da": "sk en er og et øj",
    "no": "sk en er og et øy",
    "sv": "sk en er og et öj",
    "ru": "да не ко ли ст",
    "zz": "ka ki ku 日 本",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, lang, generate_text(rng, 60, SYLLABLES[lang]))
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    edge_cases = [
        rows[0],
        (900, None, "sk en"),
        (901, "xx", None),
        (902, "xx", "123"),
        (None, "xx", "sk"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, LABELLED_SCHEMA, rows + edge_cases),
            "label",
            "count",
            "features",
        )
    )


def test_distinguishes_closely_related_languages(spark, model):
    rng = random.Random(5)
    languages = [*SYLLABLES] * 20
    docs = make_documents_df(
        spark, [generate_text(rng, 40, SYLLABLES[lang]) for lang in languages]
    )
    predictions = records(identify_languages(docs, model))
    assert [row["lang_pred"] for row in predictions] == languages
    assert [row["family_pred"] for row in predictions[:5]] == [
        "germanic",
        "germanic",
        "germanic",
        "slavic",
        "other",
    ]
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def test_edge_case_and_long_texts(spark, model):
    rng = random.Random(6)
    mixed_text = (
        generate_text(rng, 5000, SYLLABLES["da"])
        + " "
        + generate_text(rng, 200_000, SYLLABLES["ru"]).upper()
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [None, "", "12 !? 😀", mixed_text, "skøy", "skøy"]),
        "score",
        "lang",
    )
    predictions = [
        (row["lang_pred"], row["score"])
        for row in records(identify_languages(docs, model))
    ]
    assert predictions[:3] == [("und", 0)] * 3
    assert predictions[3][0] == "ru"
    assert predictions[4] == predictions[5]


@pytest.mark.parametrize("at_once", [1, 2, 7])
def test_ngram_features_are_independent_of_chunk_size(monkeypatch, at_once):
    texts = pa.array(
        [generate_text(random.Random(7), 40), *EDGE_CASE_TEXTS[1:], "1234567890 x"]
    )
    expected = language_id._ngram_features(texts)
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", at_once)
    np.testing.assert_equal(language_id._ngram_features(texts), expected)


def test_empty_tables(spark, model):
    assert records(identify_languages(make_documents_df(spark, []), model)) == []
    (row,) = records(
        identify_languages(
            make_documents_df(spark, ["text"]),
            fit_language_model(make_df(spark, LABELLED_SCHEMA, [])),
        )
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    docs = spark.range(5000).selectExpr(
        "id as doc_id", "if(id < 3, 'rare', 'common') as lang", "'a' as text"
    )
    sample = sample_labelled_docs(docs, docs, "lang", 50)
    assert dict(sample.groupBy("label").count().collect()) == {"rare": 3, "common": 47}


def test_held_out_accuracy(spark, medium_shop):
    docs = queries.read_table(spark, medium_shop, "documents")
    predictions = queries.document_languages(spark, medium_shop).join(docs, "doc_id")
    assert (
        predictions.filter("held_out")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .first()[0]
        >= 0.97
    )
