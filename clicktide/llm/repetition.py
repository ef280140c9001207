"""Quality rules for repetition within a document, measured with a word-level suffix array."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicktide.llm.columnar import annotate, to_list_array, offsets, split_words
from clicktide.llm.suffix_array import maximal_repeats

# Characters that are frequent in markup and junk, and rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"

METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeat_chars long,
    n_maximal_repeats long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


def apply_repetition_rules(
    docs: DataFrame,
    *,
    min_repeat_words: int = 5,
    max_covered_fraction: float = 0.2,
    max_repeat_words: int = 100
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag for each ``text``, in a single pass with no shuffle.

    Words are split on ASCII whitespace and compared exactly. A repeat is a sequence of ``min_repeat_words`` or
    more words that occurs at least twice in the text; occurrences may overlap. These columns are added:

    - ``n_maximal_repeats`` and ``longest_repeat`` (in words, 0 if there are no repeats);
    - ``repeat_spans``, the union of all occurrences as zero-based, end-exclusive word ranges, and its size in
      words and characters, ``n_repeat_words`` and ``repeat_chars``;
    - ``n_words``, ``word_chars``, ``n_symbols`` and ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    - ``kept``: true if repeats cover at most ``max_covered_fraction`` of ``word_chars`` and none is longer than
      ``max_repeat_words``.

    Null or empty texts get zero for all metrics and are kept. Texts are never truncated, duplicate rows are evaluated
    independently, empty input gives empty output, and input columns with any of these names are overwritten.
    """
    if min_repeat_words < 1:
        raise ValueError("a repeat has at least one word")
    with_metrics = annotate(
        docs,
        partial(_compute_metrics, min_repeat_words=min_repeat_words),
        METRICS_SCHEMA,
    )
    within_coverage_limit = (
        col("repeat_chars") <= col("word_chars") * max_covered_fraction
    )
    return with_metrics.withColumn(
        "kept", within_coverage_limit & (col("longest_repeat") <= max_repeat_words)
    )


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> dict:
    n_docs = len(texts)
    words, word_to_doc = split_words(texts)
    word_chars = pc.utf8_length(words).to_numpy()
    n_words = np.bincount(word_to_doc, minlength=n_docs)

    # Build one suffix array for the whole batch. Each text gets a disjoint symbol range and a unique sentinel.
    encoded = words.dictionary_encode()
    doc_starts = offsets(n_words + 1)[:-1]
    position_to_doc = np.repeat(np.arange(n_docs), n_words + 1)
    word_positions = np.arange(len(words)) + word_to_doc
    symbols = position_to_doc * (len(encoded.dictionary) + 1)
    symbols[word_positions] += encoded.indices.to_numpy() + 1
    repeats = maximal_repeats(symbols, min_repeat_words)

    positions = np.arange(len(symbols))
    is_covered = np.maximum.accumulate(positions + repeats.longest) > positions
    boundaries = np.flatnonzero(np.diff(is_covered, prepend=False))
    local_boundaries = boundaries - doc_starts[position_to_doc[boundaries]]
    spans = pa.StructArray.from_arrays(
        [local_boundaries[::2], local_boundaries[1::2]], ["start", "end"]
    )
    return {
        "n_words": n_words,
        "word_chars": np.bincount(word_to_doc, word_chars, n_docs).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": np.bincount(position_to_doc[is_covered], minlength=n_docs),
        "repeat_chars": np.bincount(
            word_to_doc, word_chars * is_covered[word_positions], n_docs
        ).astype(np.int64),
        "n_maximal_repeats": np.bincount(
            position_to_doc[repeats.examples], minlength=n_docs
        ),
        "longest_repeat": np.maximum.reduceat(repeats.longest, doc_starts),
        "repeat_spans": to_list_array(spans, position_to_doc[boundaries[::2]], n_docs),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_doc = pc.split_pattern(texts, "\n")
    lines = lines_per_doc.flatten()
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    line_to_doc = pc.list_parent_indices(lines_per_doc).filter(has_word).to_numpy()
    line_ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(line_to_doc * len(lines) + line_ids, return_index=True)
    return np.bincount(np.delete(line_to_doc, first_indices), minlength=len(texts))
