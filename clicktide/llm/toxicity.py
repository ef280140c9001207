"""Score documents for toxicity after deobfuscation, so obfuscated words count the same as plain ones.

The scorer is a noisy-OR over a learned lexicon: each occurrence of a term makes a document toxic with that term's
probability. Terms compete to explain the toxic documents, so words that only co-occur with insults, or come from a
heavily duplicated toxic page, get low weights. Logistic regression then calibrates the evidence for document length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, log

from clicktide.llm.columnar import (
    PerWorker,
    annotate,
    to_list_array,
    slice_by_bytes,
    split_words,
)
from clicktide.llm.deobfuscation import CharacterModel
from clicktide.llm.learning import FOLDS, fit_logistic, sample_labelled_docs, sigmoid
from clicktide.storage import materialize

# Longer words also emit a stem (their prefix plus STEM_MARK), so unseen inflections still match.
STEM_LETTERS = 5
STEM_MARK = "*"

# A candidate term must be at least this many times as frequent in toxic documents as in clean ones.
MIN_LIFT = 4

# Pseudo-count of non-toxic occurrences added to every term, to avoid overweighting rare terms.
PRIOR_TERM_COUNT = 3.0
EM_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer. ``weights`` holds the evidence, in nats, per occurrence of each of the ``terms``."""

    characters: CharacterModel
    terms: pa.Array
    weights: np.ndarray
    slopes: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> dict:
        restored_texts = self.characters.restore(texts)
        doc_indices, term_ids, counts, n_words = _count_lexicon_terms(
            restored_texts, self.terms
        )
        evidence = np.bincount(doc_indices, counts * self.weights[term_ids], len(texts))
        scores = sigmoid(
            _evidence_features(evidence, n_words) @ self.slopes + self.intercept
        ) * (n_words > 0)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_docs: int = 12_000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Fit the character model on every ``text``, and the lexicon on the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_training_docs`` documents are used, untruncated,
    and the lexicon has at most ``max_terms`` entries. Null ids, labels and texts are ignored, and a duplicate
    ``doc_id`` or text counts once. Without any toxic examples, the model scores every text 0.
    """
    char_model = CharacterModel.fit(docs)
    sample_df = (
        sample_labelled_docs(docs, labels, "toxic", max_training_docs)
        .groupBy("text", (col("label").cast("int") == 1).alias("toxic"))
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sample_df = materialize(
        deobfuscate_texts(sample_df, char_model)
        .drop("text")
        .withColumnRenamed("restored_text", "text")
    )
    lexicon = _select_candidate_terms(sample_df, max_terms)

    def extract_features(texts: pa.Array) -> dict:
        doc_indices, term_ids, counts, n_words = _count_lexicon_terms(texts, lexicon)
        term_ids, counts = (
            to_list_array(values, doc_indices, len(texts))
            for values in (term_ids, counts)
        )
        return {"terms": term_ids, "uses": counts, "n_words": n_words}

    features_df = annotate(
        sample_df, extract_features, "terms array<int>, uses array<int>, n_words long"
    )
    table = features_df.drop("text").toArrow().sort_by("doc_id")
    return ToxicityModel(char_model, lexicon, *_fit_scorer(table, len(lexicon)))


def deobfuscate_texts(docs: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Add ``restored_text``, the most likely deobfuscated form of ``text`` as lowercase words; empty for null."""
    worker_model = PerWorker(docs.sparkSession, lambda: char_model)
    return annotate(
        docs,
        lambda texts: {"restored_text": worker_model.get().restore(texts)},
        "restored_text string",
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``) using only ``text``. One pass, no shuffle.

    Null texts and texts without words score 0, and long texts are not truncated. If two decodings of a character
    tie, the literal one is used. Duplicate rows get equal scores, empty input gives empty output, and existing
    ``score`` and ``predicted`` columns are overwritten.
    """
    worker_model = PerWorker(docs.sparkSession, lambda: model)
    return annotate(
        docs,
        lambda texts: worker_model.get().score(texts),
        "score double, predicted int",
    )


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of deobfuscated texts, each word's document index, and its word and stem term ids.

    A word that is too short to stem gets the empty string as its stem.
    """
    words, doc_indices = split_words(texts)
    encoded = words.dictionary_encode()
    words = encoded.dictionary.cast(pa.string())
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), STEM_MARK, ""
    )
    stems = pc.if_else(
        pc.greater(pc.utf8_length(words), STEM_LETTERS), stems, ""
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    stem_ids = len(words) + stems.indices.to_numpy()[word_ids]
    return (
        pa.concat_arrays([words, stems.dictionary]),
        doc_indices,
        np.stack([word_ids, stem_ids]),
    )


def _count_lexicon_terms(
    texts: pa.Array, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term counts (document indices, lexicon ids, counts) and the word count of each text."""
    vocabulary, doc_indices, term_ids = _extract_terms(texts)
    lexicon_ids = pc.index_in(vocabulary, lexicon).fill_null(-1).to_numpy()[term_ids]
    pairs, counts = np.unique(
        (doc_indices << 32 | lexicon_ids)[lexicon_ids >= 0], return_counts=True
    )
    return (
        pairs >> 32,
        pairs % 2**32,
        counts,
        np.bincount(doc_indices, minlength=len(texts)),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (True, False):
            for texts in slice_by_bytes(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic)), 2**22
            ):
                vocabulary, doc_indices, term_ids = _extract_terms(texts)
                pairs, _ = np.unique(doc_indices << 32 | term_ids, return_counts=True)
                doc_freq = np.bincount(pairs % 2**32, minlength=len(vocabulary))
                yield pa.record_batch(
                    {
                        "term": vocabulary,
                        "toxic": doc_freq * is_toxic,
                        "clean": doc_freq * (not is_toxic),
                    }
                )


def _select_candidate_terms(sample_df: DataFrame, max_terms: int) -> pa.Array:
    """Return the terms most overrepresented in toxic documents, ranked by frequency-weighted log lift."""
    n_toxic, n_clean = sample_df.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    lift = col("toxic") / max(n_toxic, 1) / ((col("clean") + 0.5) / (n_clean + 1))
    candidates_df = (
        sample_df.mapInArrow(
            _count_document_frequencies, "term string, toxic long, clean long"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((col("term") != "") & (col("toxic") >= 2) & (lift >= MIN_LIFT))
        .orderBy(desc(col("toxic") * log(lift)), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in candidates_df.collect()], pa.string())


def _fit_scorer(table: pa.Table, n_terms: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the term weights and the logistic regression, which uses out-of-fold evidence to avoid label leakage."""
    is_toxic = table["toxic"].to_numpy()
    if not is_toxic.any():
        return np.zeros(n_terms), np.zeros(2), -np.inf
    doc_indices = pc.list_parent_indices(table["terms"]).to_numpy()
    term_ids, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "uses")
    )

    evidence = np.zeros(len(is_toxic))
    folds = np.random.default_rng(0).permutation(len(is_toxic))[doc_indices] % FOLDS
    for fold in range(FOLDS):
        weights = _fit_noisy_or(
            doc_indices, term_ids, counts * (folds != fold), is_toxic, n_terms
        )
        evidence += np.bincount(
            doc_indices, counts * (folds == fold) * weights[term_ids], len(is_toxic)
        )
    slopes, intercept = fit_logistic(
        _evidence_features(evidence, table["n_words"].to_numpy()), is_toxic
    )
    return (
        _fit_noisy_or(doc_indices, term_ids, counts, is_toxic, n_terms),
        slopes,
        intercept,
    )


def _fit_noisy_or(
    doc_indices: np.ndarray,
    term_ids: np.ndarray,
    counts: np.ndarray,
    is_toxic: np.ndarray,
    n_terms: int,
) -> np.ndarray:
    """Fit noisy-OR term weights by expectation-maximisation.

    A term's probability is its responsibility for toxic documents, per occurrence.
    """
    leak_weight = 0.01
    term_probs = np.full(n_terms, 0.001)
    total_counts = np.bincount(term_ids, counts, n_terms)
    for _ in range(EM_STEPS):
        evidence = np.bincount(
            doc_indices, counts * -np.log1p(-term_probs)[term_ids], len(is_toxic)
        )
        doc_weights = is_toxic / -np.expm1(-leak_weight - evidence)
        term_probs = (
            term_probs
            * np.bincount(term_ids, counts * doc_weights[doc_indices], n_terms)
            / (total_counts + PRIOR_TERM_COUNT)
        )
    return -np.log1p(-term_probs)


def _evidence_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return two log-scaled features: total evidence and smoothed evidence per hundred words."""
    return np.log1p(np.column_stack([evidence, 100 * evidence / (n_words + 100)]))
