"""Incremental secret scanning across all file versions, without scanning the same content twice.

A blob is a text, content-addressed by its SHA-256. The ledger records which rule versions have been applied to each
blob, and their findings. A run therefore scans new blobs with all rules, and known blobs only with new or changed ones.
The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from clicktide.llm.columnar import arrow_schema, sanitize_text
from clicktide.llm.repeats import deduplicate_hot_keys
from clicktide.llm.spans import Finder, find_spans
from clicktide.operators.skew import Salting
from clicktide.storage import Location, materialize

LEDGER_SCHEMA = "blob_id binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule(Finder):
    """A secret detection rule. Changing the pattern updates ``version``; bump ``revision`` after any other change."""

    revision: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}.{self.revision}.{hashlib.sha256(self.pattern.encode()).hexdigest()[:8]}"


# Generic secret patterns: assignments to credential-like names, cloud access key IDs, and long hex strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        accept=lambda match: len(match[1]) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule(
        "web_token",
        r"\beyJ[A-Za-z0-9_-]{8,512}\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        hint=r"\.eyJ",
    ),
    Rule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
    Rule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
)
RULES = GENERIC_RULES + FORMAT_RULES


class BlobLedger:
    """A folder on shared storage with one Parquet table per run. Each table is published atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def entries(self) -> DataFrame:
        """Return one row per blob scan, with the versions of the ``rules`` applied and their ``findings``."""
        spark = self._folder.spark
        run_paths = [
            (self._folder / name).path
            for name in self._folder.names()
            if name.startswith("run-")
        ]
        return (
            spark.read.schema(LEDGER_SCHEMA).parquet(*run_paths)
            if run_paths
            else spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
        )

    def append(self, entries: DataFrame) -> None:
        run_dir = self._folder / f"run-{uuid.uuid4().hex}"
        with run_dir.draft() as staging_dir:
            entries.write.parquet(staging_dir.path)
            staging_dir.publish_as(run_dir)


def scan_secrets(
    file_versions: DataFrame,
    ledger: BlobLedger,
    *,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Incrementally scan the ``text`` of all file versions, update the ledger, and return each version's findings.

    ``keys`` identify a file version, such as a path and a commit. The result has the keys, a hex ``blob_id``, and
    ``findings``: ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start, then by order in ``rules``.
    Earlier findings from other rules, or from other versions of these rules, are not reported.

    Null text is treated as the empty blob and has no findings. Texts are never truncated. Each input row gives one
    output row, even duplicates or rows with null keys; empty input gives none. Only ``keys`` and ``text`` are read.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    hashed = file_versions.select(
        struct(*keys).alias("key"),
        unhex(sha2(sanitize_text(), 256)).alias("blob_id"),
        xxhash64(*keys).alias("holder"),
        sanitize_text().alias("text"),
    )
    manifest = materialize(hashed.drop("text"))
    pending_scans = materialize(_find_pending_scans(manifest, ledger.entries(), rules))
    if not pending_scans.isEmpty():
        # Adding "holder" to the join key avoids skew from duplicate blobs. Spark broadcasts pending_scans if small.
        blobs = deduplicate_hot_keys(
            hashed.drop("key"), ["blob_id", "holder"], census=manifest
        )
        ledger.append(_scan(blobs.join(pending_scans, ["blob_id", "holder"]), rules))

    findings = materialize(_current_findings(ledger.entries(), rules))
    joined = Salting.measure(["blob_id"], left=manifest).join(
        manifest, findings, "left"
    )
    return joined.select(
        "key.*",
        lower(F.hex("blob_id")).alias("blob_id"),
        coalesce("findings", array()).alias("findings"),
    )


def _find_pending_scans(
    manifest: DataFrame, entries: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs to scan, each with its pending rule versions and one file version to read its text from."""
    applied_rules = entries.groupBy("blob_id").agg(
        flatten(collect_set("rules")).alias("seen")
    )
    pending_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    return (
        manifest.groupBy("blob_id")
        .agg(F.min("holder").alias("holder"))
        .join(applied_rules, "blob_id", "left")
        .select("blob_id", "holder", pending_versions.alias("rules"))
        .filter(size("rules") > 0)
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    schema = arrow_schema(LEDGER_SCHEMA)
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Duplicate rows with identical keys are co-located, so scan each blob only once per batch.
            _, first_indices = np.unique(
                batch["blob_id"].dictionary_encode().indices.to_numpy(),
                return_index=True,
            )
            rows_by_rules: dict[tuple, list[int]] = {}
            for row, pending_versions in zip(
                first_indices, batch["rules"].take(first_indices).to_pylist()
            ):
                rows_by_rules.setdefault(tuple(pending_versions), []).append(row)
            for pending_versions, rows in rows_by_rules.items():
                sub_batch = batch.take(rows)
                findings = [[] for _ in rows]
                for row, rule, start, end in find_spans(
                    sub_batch["text"],
                    [rules_by_version[version] for version in pending_versions],
                ):
                    findings[row].append((rule.version, start, end))
                yield pa.record_batch(
                    [sub_batch["blob_id"], sub_batch["rules"], findings], schema=schema
                )

    return blobs.select("blob_id", "rules", "text").mapInArrow(
        scan_batches, LEDGER_SCHEMA
    )


def _current_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per blob that has findings from the given rule versions."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule")
    ).cast("int")
    kind = element_at(lit([rule.kind for rule in rules]), rule_position).alias("kind")
    sorted_findings = sort_array(
        collect_set(
            struct("start", rule_position, struct(kind, "start", "end").alias("span"))
        )
    )
    return (
        entries.select("blob_id", inline("findings"))
        .filter(rule_position > 0)
        .groupBy("blob_id")
        .agg(sorted_findings["span"].alias("findings"))
    )
