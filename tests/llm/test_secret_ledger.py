"""Tests for secret scanning against reference regexes and for incremental ledger scans. All credentials are fake."""

import random
import re
from dataclasses import replace

import pytest

from clicktide.llm import queries
from clicktide.llm.secret_ledger import GENERIC_RULES, BlobLedger, Rule, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    records,
    with_conflicting_columns,
)
from tests.support import make_df

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HISTORY_SCHEMA = "path string, commit bigint, text string"


@pytest.fixture
def ledger(spark, tmp_path) -> BlobLedger:
    return BlobLedger(spark, str(tmp_path / "ledger"))


def reference_scan(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(df, order_by=("doc_id",)) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in row["findings"]]
        for row in records(df, order_by)
    ]


def test_findings_match_reference_scan(spark, ledger):
    rng = random.Random(3)
    parts = [
        "Token",
        "toKen",
        "API_key",
        "=",
        ": ",
        "'",
        "abcdef012345",
        "abcde",
        "AKIA",
        "EXAMPLE0",
        "😀",
        " ",
    ]
    texts = [*EDGE_CASE_TEXTS, "token:token:abcdef", "word " * 400_000 + ACCESS_KEY]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    result = scan_secrets(
        with_conflicting_columns(
            make_documents_df(spark, texts), "blob_id", "findings", "holder"
        ),
        ledger,
    )
    assert collect_findings(result) == [reference_scan(text or "") for text in texts]


def test_detects_known_credential_formats(spark, ledger):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP",
        "web_token": "eyJMADEUPMADEUP.eyJMADEUP.MADEUP",
        "bearer": "Authorization: Bearer " + "X" * 24,
        "url_password": "https://user:made-up@example.com",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "google_key": "AIza" + "X" * 35,
    }
    findings = collect_findings(
        scan_secrets(make_documents_df(spark, texts.values()), ledger)
    )
    assert [[kind for kind, *_ in spans] for spans in findings] == [
        [kind] for kind in texts
    ]


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def scan(history, rules):
        result = scan_secrets(
            make_df(spark, HISTORY_SCHEMA, history),
            ledger,
            keys=["path", "commit"],
            rules=rules,
        )
        return (
            collect_findings(result, ["commit"]),
            ledger.entries().selectExpr("sum(size(rules))").first()[0],
        )

    leak = [("access", 0, 20)]
    history = [
        ("a", 1, ACCESS_KEY),
        ("a", 1, ACCESS_KEY),
        ("a", 2, "pin 1234"),
        (None, 3, ACCESS_KEY),
    ]
    assert scan(history, GENERIC_RULES) == ([leak, leak, [], leak], 2 * 3)
    history += [("moved", 4, ACCESS_KEY), ("b", 5, "new")]
    assert scan(history, GENERIC_RULES) == ([leak, leak, [], leak, leak, []], 3 * 3)

    stricter_rule = replace(GENERIC_RULES[1], pattern="AKIA[A-Z0-9]{30}")
    updated_rules = [GENERIC_RULES[0], stricter_rule, Rule("pin", r"pin \d+")]
    for _ in range(2):
        assert scan(history, updated_rules) == (
            [[], [], [("pin", 0, 8)], [], [], []],
            3 * 3 + 3 * 2,
        )


def test_heavily_duplicated_blob_is_scanned_once(spark, ledger):
    docs = spark.range(90_000).selectExpr(
        "id as doc_id", f"if(id % 3 > 0, '{ACCESS_KEY}', null) as text"
    )
    assert scan_secrets(docs, ledger).filter("size(findings) = 1").count() == 60_000
    assert ledger.entries().count() == 2


def test_duplicate_rows_with_skewed_key_are_scanned_once(spark, ledger):
    docs = spark.range(180_000).selectExpr(
        "if(id % 3 = 0, null, id) as doc_id",
        f"if(id % 3 = 0, '{ACCESS_KEY}', 'plain') as text",
    )
    counts = (
        scan_secrets(docs, ledger)
        .selectExpr("size(findings) as n")
        .groupBy("n")
        .count()
    )
    assert dict(counts.collect()) == {0: 120_000, 1: 60_000}
    assert ledger.entries().count() == 2


def test_empty_table(spark, ledger):
    assert collect_findings(scan_secrets(make_documents_df(spark, []), ledger)) == []


def test_query_matches_reference_scan(spark, small_shop):
    docs = records(queries.read_table(spark, small_shop, "documents"))
    for doc, row in zip(
        docs, records(queries.document_secrets(spark, small_shop)), strict=True
    ):
        spans = reference_scan(doc["text"])
        assert row["spans"] == ",".join(":".join(map(str, span)) for span in spans)
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
