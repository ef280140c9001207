"""PII detection and redaction: loose patterns generate candidate spans, and boosted trees classify them.

Spans that pass a strict format check are always redacted. Other candidates are scored on their format and
surrounding context, and are redacted if their calibrated probability meets the threshold for their kind.
"""

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, coalesce, inline, struct, xxhash64

from clicktide.llm.boosting import LEVELS, Tree, fit_boosted_trees, predict_margins
from clicktide.llm.columnar import annotate
from clicktide.llm.learning import fit_logistic, sigmoid
from clicktide.llm.spans import Finder, find_spans

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
PII_SPANS_SCHEMA = "pii_spans array<struct<kind: string, start: long, end: long, verified: boolean, probability: double>>"
CONTEXT_CHARS = 40

# Context keywords that indicate either PII or a non-sensitive number.
PII_CUES = re.compile(
    r"\b(?:account|call|card|cell|contact|e-?mail|fax|iban|ip|mobile|passport|phone|social security|ssn|taxpayer"
    r"|tel|telefon|telephone|visa|write to)\b"
)
NON_PII_CUES = re.compile(
    r"\b(?:build|dated?|invoice|isbn|order|pages?|part|population|price|scores?|serial|since|sku|total|tracking"
    r"|version)\b"
)
DATE = re.compile(
    r"(?:19|20)\d\d\D?[01]\d\D?[0-3]\d\b|[0-3]?\d\D[0-3]?\d\D(?:19|20)\d\d\b|(?:(?:19|20)\d\d\D?)+$"
)


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_card_number(value: str) -> bool:
    """Return whether a value has 14 to 19 digits and passes the Luhn check."""
    digits = _digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_ipv4(value: str) -> bool:
    return all(
        re.fullmatch(r"0*(?:1?\d?\d|2[0-4]\d|25[0-5])", octet)
        for octet in value.split(".")
    )


# The lookbehinds avoid restarting the search at every character of a long run. They do not affect the matches.
STRICT_FINDERS = (
    Finder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        hint=r"@[A-Za-z0-9-]+\.",
    ),
    Finder(
        "ip",
        r"(?<!\d)\d++(?:\.\d++){3}",
        hint=r"\d\.\d+\.\d+\.\d",
        accept=lambda match: _is_ipv4(match[0]),
    ),
    Finder(
        "card", r"\d(?:[ -]?\d){13,}", accept=lambda match: is_card_number(match[0])
    ),
    Finder(
        "phone",
        r"\+\d[ ().\d-]+\d",
        accept=lambda match: 10 <= len(_digits(match[0])) <= 15,
    ),
)

_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_OPEN = r"(?<![\w+]|\d[.-])"
_CLOSE = r"(?!\w|[.-]\d)"
LOOSE_FINDERS = (
    Finder(
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:(?:\.|{_DOT})[a-z]{{2,}})+",
        hint=rf"(?i:[\[(]at[\])]|{_DOT})",
    ),
    Finder(
        "ip", rf"{_OPEN}\d{{1,5}}(?:\.\d{{1,5}}){{3}}{_CLOSE}", hint=r"\d\.\d+\.\d+\.\d"
    ),
    Finder(
        "ip",
        r"(?i)(?<![\w:])(?:[\da-f]{0,4}:){2,7}[\da-f]{1,4}(?![\w:])",
        hint=r":[\da-fA-F]{0,4}:",
    ),
    Finder(
        "card", rf"{_OPEN}\d(?:[ .-]?\d){{12,18}}{_CLOSE}", hint=r"\d(?:[ .-]?\d){12}"
    ),
    Finder(
        "phone",
        rf"{_OPEN}\+?\(?\d(?:[ ().-]{{0,2}}\d){{6,14}}{_CLOSE}",
        hint=r"\d(?:[ ().-]{0,2}\d){6}",
    ),
    Finder(
        "national_id",
        rf"{_OPEN}\d{{3}}[ -]?\d\d[ -]?\d{{4}}{_CLOSE}",
        hint=r"\d{3}[ -]?\d\d[ -]?\d{4}",
    ),
    Finder("iban", r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?\b"),
)


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    verified: bool
    probability: float = 0.0


@dataclass(frozen=True)
class PiiModel:
    """A boosted tree classifier with Platt scaling and a redaction probability threshold for each PII kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def select(self, texts: pa.Array) -> list[list[Candidate]]:
        """Return the spans to redact in each text, sorted by start offset and then by ``KINDS`` order."""
        candidates, features = _generate_candidates(texts)
        if not any(candidates):
            return candidates
        margins = predict_margins(
            self.trees, np.array([row for rows in features for row in rows])
        )
        probs = iter(sigmoid(self.slope * margins + self.intercept).tolist())
        return [
            self._resolve([span._replace(probability=next(probs)) for span in spans])
            for spans in candidates
        ]

    def _resolve(self, candidates: list[Candidate]) -> list[Candidate]:
        """Keep all verified spans, then greedily add spans that meet their threshold, by descending probability.

        A span is skipped if it is contained in a verified span or overlaps a previously selected unverified span.
        """
        verified = [span for span in candidates if span.verified]
        starts = [span.start for span in verified]
        max_ends = [0, *accumulate((span.end for span in verified), max)]
        eligible = [
            span
            for span in candidates
            if span.probability >= self.thresholds[span.kind]
        ]
        selected: list[Candidate] = []
        for span in sorted(
            eligible, key=lambda span: (-span.probability, span.start - span.end)
        ):
            index = bisect_left(selected, span.end, key=lambda other: other.start)
            is_disjoint = index == 0 or selected[index - 1].end <= span.start
            if is_disjoint and max_ends[bisect_right(starts, span.start)] < span.end:
                insort(selected, span, key=_span_sort_key)
        return sorted(verified + selected, key=_span_sort_key)


def fit_pii_model(
    examples: DataFrame, *, max_candidates: int = 50_000, precision: float = 0.98
) -> PiiModel:
    """Train on at most ``max_candidates`` candidates from rows of ``text`` and labelled ``spans`` (kind, start, end).

    Two thirds of the texts train the trees. The rest are used for calibration and to pick each kind's lowest
    threshold (at least 0.5) that achieves ``precision``. With no examples, the model redacts only verified spans.
    """

    def extract_candidates(texts: pa.Array) -> dict:
        return {
            "found": [
                [(*span[:3], row) for span, row in zip(*pair)]
                for pair in zip(*_generate_candidates(texts))
            ]
        }

    schema = "found array<struct<kind: string, start: long, end: long, features: array<int>>>"
    is_pii = array_contains("spans", struct("kind", "start", "end"))
    sample = (
        annotate(examples.select("text", "spans"), extract_candidates, schema)
        .select(xxhash64("text").alias("lot"), "spans", inline("found"))
        .select(
            "lot",
            "start",
            "end",
            "kind",
            "features",
            is_pii.eqNullSafe(True).alias("truth"),
        )
        .orderBy("lot", "start", "end", "kind", "features")
        .limit(max_candidates)
        .toArrow()
    )
    if not len(sample):
        return PiiModel([], 0.0, 0.0, dict.fromkeys(KINDS, np.inf))
    features, labels = (
        np.array(sample["features"].to_pylist()),
        sample["truth"].to_numpy(),
    )
    is_calibration, kinds = sample["lot"].to_numpy() % 3 == 0, sample["kind"].to_numpy()

    trees = fit_boosted_trees(features[~is_calibration], labels[~is_calibration])
    margins, labels, kinds = (
        predict_margins(trees, features[is_calibration]),
        labels[is_calibration],
        kinds[is_calibration],
    )
    (slope,), intercept = fit_logistic(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in KINDS
    }
    return PiiModel(trees, float(slope), intercept, thresholds)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans`` with the PII in each ``text``, sorted by start and then kind, in one pass with no shuffle.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``verified`` flag for the
    strict check, and the model's ``probability``. If overlapping candidates tie on probability, the longer is kept.

    Null or empty texts have no spans, and long texts are searched in full. Duplicate rows get identical results,
    empty input gives empty output, and an existing ``pii_spans`` column is replaced.
    """
    return annotate(
        docs, lambda texts: {"pii_spans": model.select(texts)}, PII_SPANS_SCHEMA
    )


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Like ``find_personal_data``, but add ``redacted_text`` with spans replaced by placeholders such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Texts with no spans, including nulls, are returned unchanged.
    """

    def redact(texts: pa.Array) -> dict:
        pii_spans = model.select(texts)
        return {
            "redacted_text": [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, pii_spans)
            ]
        }

    redacted = annotate(docs, redact, "redacted_text string")
    return redacted.withColumn("redacted_text", coalesce("redacted_text", "text"))


def _span_sort_key(span: Candidate) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


def _generate_candidates(
    texts: pa.Array,
) -> tuple[list[list[Candidate]], list[list[list[int]]]]:
    """Return each text's candidate spans, sorted by start offset, and their features. Spans may overlap."""
    spans_by_row: list[dict[tuple, bool]] = [{} for _ in range(len(texts))]
    for row, finder, start, end in find_spans(texts, STRICT_FINDERS + LOOSE_FINDERS):
        spans_by_row[row].setdefault(
            (finder.kind, start, end), finder in STRICT_FINDERS
        )
    candidates, features = [], []
    for row, spans in enumerate(spans_by_row):
        text = texts[row].as_py() if spans else ""
        candidates.append(
            sorted(
                (Candidate(*span, verified) for span, verified in spans.items()),
                key=_span_sort_key,
            )
        )
        features.append([_extract_features(text, span) for span in candidates[-1]])
    return candidates, features


def _extract_features(text: str, span: Candidate) -> list[int]:
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + CONTEXT_CHARS].lower()
    run_lengths = [len(digit_run) for digit_run in re.findall("[0-9]+", value)] or [0]
    format_features = [
        *(span.kind == kind for kind in KINDS),
        *(value.count(char) for char in " .-(:+["),
        *(
            len(value),
            len(run_lengths),
            sum(run_lengths),
            min(run_lengths),
            max(run_lengths),
            run_lengths[0],
            run_lengths[-1],
        ),
        _passes_strict_check(span.kind, value),
        value.startswith("0"),
        DATE.match(value) is not None,
    ]
    context_features = [
        *(_distance_to_cue(cues, left_context) for cues in (PII_CUES, NON_PII_CUES)),
        *(cues.search(right_context) is not None for cues in (PII_CUES, NON_PII_CUES)),
        *(
            len(_digits(adjacent_chars))
            for adjacent_chars in (left_context[-3:], right_context[:2])
        ),
    ]
    return [
        min(int(feature), LEVELS - 1) for feature in format_features + context_features
    ]


def _passes_strict_check(kind: str, value: str) -> bool:
    """Run the strict check on the value in isolation, since in context it may have merged with an adjacent number."""
    matches = (
        (finder, regex.fullmatch(finder.pattern, value))
        for finder in STRICT_FINDERS
        if finder.kind == kind
    )
    return any(match and finder.accept(match) for finder, match in matches)


def _distance_to_cue(cues: re.Pattern, left_context: str) -> int:
    return min(
        (len(left_context) - cue.end() for cue in cues.finditer(left_context)),
        default=LEVELS,
    )


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probs >= threshold]
        if selected_labels.size and selected_labels.mean() >= precision:
            return float(threshold)
    return np.inf


def _redact_spans(text: str, spans: Sequence[Candidate]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
