"""Tests for PII detection against reference regexes and held-out examples. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from clicktide.llm import queries
from clicktide.llm.boosting import fit_boosted_trees, predict_margins
from clicktide.llm.pii import find_personal_data, fit_pii_model, redact_personal_data
from clicktide.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def reference_scan(text: str) -> list[tuple]:
    def reversed_digits(value):
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(reversed_digits(value)[::2])
            + sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits(value)[1::2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(reversed_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(reversed_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 64, (3000, 5))
    labels = (features[:, 1] > 20) ^ (features[:, 3] > 40)
    trees = fit_boosted_trees(features[:2000], labels[:2000])
    assert (
        (predict_margins(trees, features[2000:]) > 0) == labels[2000:]
    ).mean() > 0.99


def test_verified_spans_match_reference_scan(spark, model):
    rng = random.Random(11)
    parts = [
        "a",
        "_",
        "@b.c",
        "@",
        ".",
        ".255",
        ".256",
        ".007",
        "4111",
        "1111",
        "18",
        "+1",
        " ",
        "-",
        "(",
        "😀",
        "٣",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "a@b@c.d",
        *("".join(rng.choices(parts, k=120)) for _ in range(1500)),
    ]
    kinds = set()
    for text, row in zip(
        texts,
        records(find_personal_data(make_documents_df(spark, texts), model)),
        strict=True,
    ):
        verified = [
            (span["kind"], span["start"], span["end"])
            for span in row["pii_spans"]
            if span["verified"]
        ]
        assert verified == reference_scan(text or "")
        kinds.update(kind for kind, *_ in verified)
    assert kinds == {"email", "ip", "card", "phone"}


def test_precision_and_recall_on_held_out_examples(spark, model):
    rows = records(
        find_personal_data(generate_synthetic_examples(spark, 2000, seed=1), model),
        ["text"],
    )
    detected = [
        any(
            span["start"] <= true_span["start"] and true_span["end"] <= span["end"]
            for span in row["pii_spans"]
        )
        for row in rows
        for true_span in row["spans"]
    ]
    false_positives = [
        any(not span["verified"] for span in row["pii_spans"])
        for row in rows
        if not row["spans"]
    ]
    assert np.mean(detected) > 0.95
    assert np.mean(false_positives) < 0.02


def test_redaction_depends_on_context(spark, model):
    redactions = {
        "Phone: 2025550143, thanks": "Phone: [PHONE], thanks",
        "Order 2025550143, thanks": "Order 2025550143, thanks",
        "ask jo [at] example [dot] org or jo@example.org.": "ask [EMAIL] or [EMAIL].",
        "SSN 123-45-6789 since 2021-03-14": "SSN [NATIONAL_ID] since 2021-03-14",
        "root@10.0.0.1 paid with 4111 1111 1111 1111": "[EMAIL] paid with [CARD]",
        "from 10.0.0.17 4111111111111111 +1 (202) 555-0143 10.0.0.1": "from [IP] [CARD] [PHONE] [IP]",
        "Version 2.0, 1999-2004, at 12:30:45": "Version 2.0, 1999-2004, at 12:30:45",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, redactions), "redacted_text", "pii_spans"
    )
    assert [
        row["redacted_text"] for row in records(redact_personal_data(docs, model))
    ] == list(redactions.values())


def test_long_repetitive_texts_are_scanned_in_linear_time(spark, model):
    texts = [
        fragment * 500_000 + " jo@example.org 10.0.0.1"
        for fragment in ("a", "1", "a.", "1:")
    ]
    for row in records(redact_personal_data(make_documents_df(spark, texts), model)):
        assert row["redacted_text"].endswith(" [EMAIL] [IP]")


def test_empty_tables(spark, model):
    assert records(find_personal_data(make_documents_df(spark, []), model)) == []
    untrained_model = fit_pii_model(generate_synthetic_examples(spark, 0))
    (row,) = records(
        redact_personal_data(
            make_documents_df(spark, ["jo@example.org, phone 2025550143"]),
            untrained_model,
        )
    )
    assert row["redacted_text"] == "[EMAIL], phone 2025550143"


def test_query_matches_reference_scan(spark, medium_shop):
    docs = records(queries.read_table(spark, medium_shop, "documents"))
    for doc, row in zip(
        docs, records(queries.document_personal_data(spark, medium_shop)), strict=True
    ):
        expected = reference_scan(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        actual = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row["spans"])
        ]
        assert [span for span in actual if span in expected] == expected
        # On this data, the model only adds valid values that the reference scan missed because of an adjacent number.
        assert all(
            reference_scan(doc["text"][start:end]) == [(kind, 0, end - start)]
            for kind, start, end in actual
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            expected
        )
