"""Two-stage language identification: predict the language family, then the language within it.

Both stages use linear SVMs on hashed character n-grams. Family classifiers are one-vs-rest. Language classifiers
are one-vs-one: each is trained on just two languages, so it learns only the features that distinguish them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicktide.llm.columnar import (
    PerWorker,
    factorize_code_points,
    annotate,
    to_code_points,
)
from clicktide.llm.learning import fit_linear_svm, sample_labelled_docs, sigmoid

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 12
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Small enough that each chunk's arrays fit in the CPU cache, regardless of text length.
CHARACTERS_AT_ONCE = 2**15

# Scales margins to confidences so that a text exactly on the SVM margin scores 0.98.
MARGIN_SCALE = 4.0

# ISO 639-1 codes by language family. Unlisted languages are grouped into an "other" family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
}


@dataclass(frozen=True)
class FamilyClassifier:
    """A family's one-vs-rest SVM ``weights``, plus one-vs-one weights in ``duels`` (one row per language pair)."""

    name: str
    languages: list[str]
    weights: np.ndarray
    duels: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes and its lowest pairwise confidence, which breaks ties."""
        margins = np.full(
            (len(features), len(self.languages), len(self.languages)), np.inf
        )
        first, second = np.triu_indices(len(self.languages), 1)
        margins[:, first, second] = np.einsum("if,jf->ij", features, self.duels)
        margins[:, second, first] = -margins[:, first, second]
        confidence = sigmoid(MARGIN_SCALE * margins.min(axis=2))
        best_indices = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.languages, object)[best_indices],
            confidence[np.arange(len(features)), best_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: list[FamilyClassifier]

    def predict(self, texts: pa.Array) -> dict:
        features, has_letter = _ngram_features(texts)
        family_names, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            margins = np.einsum(
                "if,jf->ij",
                features,
                np.array([family.weights for family in self.families], float),
            )
            odds = np.exp(
                MARGIN_SCALE / 2 * (margins - margins.max(axis=1, keepdims=True))
            )
            for family_index, family in enumerate(self.families):
                mask = has_letter & (margins.argmax(axis=1) == family_index)
                languages[mask], confidence = family.decide(features[mask])
                family_names[mask], scores[mask] = family.name, confidence / odds[
                    mask
                ].sum(axis=1)
        return {"lang_pred": languages, "score": scores, "family_pred": family_names}


def fit_language_model(
    docs: DataFrame,
    *,
    max_training_docs: int = 4000,
    families: Mapping[str, str] = FAMILIES
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_training_docs`` documents, balanced across languages.

    Executors encode each full text as 8 KB of features, which are used to fit the SVMs. Rows with a null
    ``doc_id``, ``lang`` or ``text``, or with no letters, are skipped. Documents are deduplicated by ``doc_id``.
    """

    def encode(texts: pa.Array) -> dict:
        features, has_letter = _ngram_features(texts)
        return {
            "features": [row.tobytes() for row in features.astype(np.float16)],
            "has_letter": has_letter,
        }

    sample = sample_labelled_docs(docs, docs, "lang", max_training_docs)
    encoded = annotate(sample, encode, "features binary, has_letter boolean").filter(
        "has_letter"
    )
    table = encoded.select("doc_id", "label", "features").toArrow().sort_by("doc_id")
    features = np.empty((len(table), 2**FEATURE_BITS), np.float32)
    for row, packed in enumerate(table["features"]):
        features[row] = np.frombuffer(packed.as_py(), np.float16)

    labels = np.array(table["label"].to_pylist(), object)
    family_by_language = {
        language: name
        for name, languages in families.items()
        for language in languages.split()
    }
    members: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        members.setdefault(family_by_language.get(language, "other"), []).append(
            language
        )
    return LanguageModel(
        [
            _fit_family(name, languages, features, labels)
            for name, languages in members.items()
        ]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``family_pred`` and a ``score`` in [0, 1] based on ``text``, in one pass with no shuffle.

    Texts that are null or have no letters get ``und`` and score 0, as do all texts if the model had no training
    data. Texts are never truncated. Exact ties go to the first language in code point order. Duplicate rows get
    identical predictions, empty input gives empty output, and existing columns with these three names are replaced.
    """
    worker_model = PerWorker(docs.sparkSession, lambda: model)
    schema = "lang_pred string, score double, family_pred string"
    return annotate(docs, lambda texts: worker_model.get().predict(texts), schema)


def _fit_family(
    name: str, languages: list[str], features: np.ndarray, labels: np.ndarray
) -> FamilyClassifier:
    weights = fit_linear_svm(features, np.where(np.isin(labels, languages), 1, -1))
    pair_weights = [
        fit_linear_svm(features, (labels == first).astype(int) - (labels == second))
        for first, second in combinations(languages, 2)
    ]
    return FamilyClassifier(
        name,
        languages,
        weights,
        np.array(pair_weights, np.float32).reshape(-1, features.shape[1]),
    )


def _ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the square roots of each text's relative hashed n-gram frequencies, and whether it contains a letter.

    Letters are lowercased and all other characters are treated as spaces. All-space n-grams hash to feature 0,
    which is excluded from normalization and holds the intercept constant instead.
    """
    code_points, offsets = to_code_points(texts, end=" " * LONGEST_NGRAM)
    counts = np.zeros(len(texts) << FEATURE_BITS, np.int64)
    has_letter = np.zeros(len(texts), bool)
    for start in range(0, len(code_points), CHARACTERS_AT_ONCE):
        stop = start + CHARACTERS_AT_ONCE
        # N-grams overlap the previous chunk. The first chunk wraps around to the last text's trailing spaces.
        letters = _normalize_letters(
            np.concatenate(
                [
                    code_points.take(range(start - LONGEST_NGRAM, start)),
                    code_points[start:stop],
                ]
            )
        )
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )
        has_letter[text_indices[letters[LONGEST_NGRAM:] > 0]] = True

        buckets = counts[
            text_indices[0] << FEATURE_BITS : (text_indices[-1] + 1) << FEATURE_BITS
        ]
        bucket_offsets = (text_indices - text_indices[0]) << FEATURE_BITS
        hashes = np.zeros_like(letters)
        for _ in range(LONGEST_NGRAM):
            hashes = (np.roll(hashes, 1) + letters) * HASH_MULTIPLIER
            buckets += np.bincount(
                bucket_offsets + (hashes[LONGEST_NGRAM:] >> (32 - FEATURE_BITS)),
                minlength=len(buckets),
            )
    features = counts.reshape(len(texts), -1).astype(np.float32)
    features = np.sqrt(
        features / np.maximum(features[:, 1:].sum(axis=1, keepdims=True), 1)
    )
    features[:, 0] = 0.3
    return features, has_letter


def _normalize_letters(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and map all other characters to 0."""
    characters, indices = factorize_code_points(code_points)
    return np.array(
        [ord(char.lower()[0]) if char.isalpha() else 0 for char in characters],
        np.uint32,
    ).take(indices)
