"""Deobfuscate leetspeak, letter spacing and repeated letters with noisy-channel decoding.

Each input character is a column in a lattice whose arcs are its candidate decodings: the character itself, a
lookalike letter, a word boundary, or a deletion. An arc's cost is its channel cost plus its negative log-probability
under a character language model. The Viterbi algorithm finds the minimum-cost path.

Most columns have a single arc, and all paths converge once a run of such columns fills the model's context. Only
the spans around ambiguous columns therefore need to be searched, and spans from many texts are decoded as one
vectorized batch.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.columnar import (
    factorize_code_points,
    to_code_points,
    concat_ranges,
    slice_by_bytes,
    sanitize_text,
)

# Leetspeak characters mapped to the letters they can represent.
LEET = {
    "!": "il",
    "$": "s",
    "+": "t",
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Lowercase Greek and Cyrillic letters mapped to the Latin letters they resemble in either case.
HOMOGLYPHS = {
    "α": "a",
    "β": "b",
    "ε": "e",
    "η": "hn",
    "ι": "i",
    "κ": "k",
    "μ": "mu",
    "ν": "nv",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "uy",
    "χ": "x",
    "а": "a",
    "в": "b",
    "е": "e",
    "к": "k",
    "м": "m",
    "н": "h",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
}

# Characters used to mask a vowel, and separators inserted to break up a word.
MASKS = {"#": "aeiou", "*": "aeiou"}
SPACERS = (
    "*-./_~·\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
    "\N{ZERO WIDTH NO-BREAK SPACE}"
)

# Maximum gap between the letters of a spaced-out word. The padding between texts is wider, so no word spans two texts.
MAX_GAP = 3

# Channel costs, in nats.
LEET_COST = 1.0
MASK_COST = 4.0
SIGN_WITHIN_WORD_COST = 5.0
DROP_SPELLING_GAP_COST = 0.5
DROP_STRAY_SPACER_COST = 5.0
DROP_FROM_RUN_COST = 0.5
DROP_FROM_PAIR_COST = 7.0

# The model predicts each symbol from the previous HISTORY symbols in the word. Symbol 0 is a word boundary, 1 to 26
# are a to z, and all other letters share the remaining values. N-gram counts are hashed into a fixed-size table.
HISTORY = 4
SYMBOL_BITS = 6
TABLE_BITS = 22
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_TRUST, TRUST_COUNT = 0.9, 2.0

# Longer spans are decoded in parts of roughly this many columns to bound the number of Viterbi steps.
MAX_STRETCH = 256
BREAK, NOTHING = ord(" "), 0

# Longer texts are decoded in chunks to bound the lattice size. Split patterns are listed in order of preference: all
# paths converge at whitespace with two letters on each side, so splitting there never breaks up an obfuscated word.
MAX_PIECE_CHARS = 2**19
CUTS = (re.compile(r"[^\W\d_]{2}\s(?=[^\W\d_]{2})"), re.compile(r"\s"))


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated 5-gram model of the characters within words."""

    counts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Count the n-grams in ``text`` into a fixed-size hash table, skipping spans that look obfuscated."""
        bucket_counts = (
            docs.select(sanitize_text().alias("text"))
            .mapInArrow(_count_ngrams, "cell int, count long")
            .groupBy("cell")
            .agg(F.sum("count").cast("float").alias("count"))
            .toArrow()
        )
        counts = np.zeros(2**TABLE_BITS, np.float32)
        counts[bucket_counts["cell"].to_numpy()] = bucket_counts["count"].to_numpy()
        return cls(counts)

    def surprise(self, histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's negative log-probability given its history. Repeated word boundaries have zero cost."""
        ngrams = histories << SYMBOL_BITS | symbols
        probability = np.float32(2.0**-SYMBOL_BITS)
        for length in range(HISTORY + 1):
            history_counts, ngram_counts = (
                self.counts.take(idx) for idx in _ngram_table_indices(ngrams, length)
            )
            weight = MAX_TRUST / (history_counts + TRUST_COUNT)
            probability = (
                weight * np.minimum(ngram_counts, history_counts)
                + (1 - weight * history_counts) * probability
            )
        return np.where(ngrams == 0, 0, -np.log(probability))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, lowercased and with non-letters replaced by spaces."""
        chunks = _chunk_texts(texts)
        restored = pa.concat_arrays(
            [self._decode(Lattice(part)) for part in slice_by_bytes(chunks.flatten())]
        )
        return pc.binary_join(pa.ListArray.from_arrays(chunks.offsets, restored), "")

    def _decode(self, lattice: Lattice) -> pa.Array:
        ambiguous_idx = np.flatnonzero(lattice.is_doubtful)
        decoded = lattice.plain.copy()
        if ambiguous_idx.size:
            starts, lengths = _find_ambiguous_spans(lattice, ambiguous_idx)
            for columns, emitted in self._viterbi(lattice, starts, lengths):
                decoded[columns] = emitted
        joined = decoded.tobytes().decode("utf-32-le")
        bounds = zip(lattice.starts[:-1], lattice.starts[1:] - HISTORY)
        return pa.array(
            [joined[start:end].replace(chr(NOTHING), "") for start, end in bounds],
            pa.string(),
        )

    def _viterbi(
        self, lattice: Lattice, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Decode all spans and yield the columns and best-path emissions for each step, in backtracking order."""
        span_ids = np.arange(len(starts))
        cost = np.zeros(len(starts))
        history = np.zeros(len(starts), np.uint32)
        for offset in range(HISTORY, 0, -1):
            history = _advance_histories(history, lattice.symbols[starts - offset])

        steps, active = [], span_ids
        while active.size:
            path, emitted, channel_cost = lattice.arcs(
                starts[span_ids[active]] + len(steps)
            )
            parent = active[path]
            symbols = _encode_symbols(emitted)
            is_deletion = emitted == NOTHING
            span_ids = span_ids[parent]
            history = history[parent]
            cost = (
                cost[parent]
                + channel_cost
                + np.where(is_deletion, 0, self.surprise(history, symbols))
            )
            history = np.where(
                is_deletion, history, _advance_histories(history, symbols)
            )

            # Keep only the minimum-cost path into each state. Each span ends in a single final state.
            has_ended = lengths[span_ids] == len(steps) + 1
            best = _argmin_by_state(
                span_ids << 32 | np.where(has_ended, 0, history), cost
            )
            span_ids = span_ids[best]
            history = history[best]
            cost = cost[best]
            has_ended = has_ended[best]
            steps.append(
                (
                    starts[span_ids] + len(steps),
                    emitted[best],
                    parent[best],
                    np.flatnonzero(has_ended),
                )
            )
            active = np.flatnonzero(~has_ended)

        best_paths = active
        for columns, emitted, parent, ended in reversed(steps):
            best_paths = np.concatenate([best_paths, ended])
            yield columns[best_paths], emitted[best_paths]
            best_paths = parent[best_paths]


class Lattice:
    """Decoding lattice for a slice of texts. ``plain`` holds each column's literal value: a letter or word boundary."""

    def __init__(self, texts: pa.Array):
        code_points, self.starts = to_code_points(texts, end="\n" * HISTORY)
        characters, self._places = factorize_code_points(code_points)
        characters = [_normalize_char(char) for char in characters]
        plain = np.array(
            [ord(char) if char.isalpha() else BREAK for char in characters], "<u4"
        )
        self.plain, self.symbols = plain.take(self._places), _encode_symbols(
            plain
        ).take(self._places)
        char_map = LEET | HOMOGLYPHS | MASKS
        self._lookalikes = (
            np.array([char_map.get(char, "") for char in characters])
            .view("<u4")
            .reshape(len(plain), -1)
        )

        def is_in(charset: Container[str]) -> np.ndarray:
            return np.array([char in charset for char in characters]).take(self._places)

        letter, leet_char = self.symbols > 0, is_in(LEET)
        word_char = letter | leet_char
        enclosed = _lag(word_char) & _lead(word_char)
        letter_spacing = _find_letter_spacing(word_char)
        inner_spacer = is_in(SPACERS) & enclosed

        # Leet characters are only substituted in spaced-out words or near a letter; homoglyphs, near a Latin letter.
        doubled = np.where(
            letter,
            self.plain == _lag(self.plain),
            leet_char & (code_points == _lag(code_points)),
        )
        in_run = doubled & (_lag(doubled) | _lead(doubled))
        leet_char &= ~_find_decorative_symbols(
            leet_char & (in_run | _lead(in_run)), letter
        )
        leet = _near(letter | letter_spacing, leet_char)
        homoglyph = _near(letter & (self.plain <= ord("z")), is_in(HOMOGLYPHS))
        repeated = doubled & (letter | leet)

        self._is_mask = is_in(MASKS) & enclosed & ~letter_spacing
        self._is_substitute = leet | homoglyph | self._is_mask
        self._within_word = homoglyph | (self._is_substitute & enclosed)
        self._droppable = [
            # Apply the deletion cost once per gap, regardless of its width.
            (letter_spacing & _lag(letter_spacing), 0.0),
            (letter_spacing, DROP_SPELLING_GAP_COST),
            (repeated & in_run, DROP_FROM_RUN_COST),
            (inner_spacer, DROP_STRAY_SPACER_COST),
            (repeated, DROP_FROM_PAIR_COST),
        ]
        self.is_disguised = self._is_substitute | letter_spacing | (repeated & in_run)
        self.is_doubtful = self.is_disguised | inner_spacer | repeated

    def arcs(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``columns``, emitted code point and channel cost of every arc in those columns."""
        masks, costs = zip(*self._droppable)
        drop_cost = np.select([mask[columns] for mask in masks], costs, np.inf)
        dropped = np.flatnonzero(drop_cost < np.inf)
        substitutes = np.flatnonzero(self._is_substitute[columns])
        lookalikes = self._lookalikes[self._places[columns[substitutes]]]
        substitute_cost = np.where(
            self._is_mask[columns[substitutes]], MASK_COST, LEET_COST
        )
        substitute_idx, candidate_idx = np.nonzero(lookalikes)
        arc_groups = [
            (
                np.arange(len(columns)),
                self.plain[columns],
                self._within_word[columns] * SIGN_WITHIN_WORD_COST,
            ),
            (
                substitutes[substitute_idx],
                lookalikes[substitute_idx, candidate_idx],
                substitute_cost[substitute_idx],
            ),
            (dropped, np.full(len(dropped), NOTHING, np.uint32), drop_cost[dropped]),
        ]
        return tuple(np.concatenate(arrays) for arrays in zip(*arc_groups))


def _chunk_texts(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of consecutive chunks small enough for one lattice."""
    return pa.array(
        [list(_split_text(text)) for text in texts.to_pylist()], pa.list_(pa.string())
    )


def _split_text(text: str) -> Iterator[str]:
    start = 0
    while (limit := start + MAX_PIECE_CHARS) < len(text):
        matches = (
            pattern.search(text, limit - MAX_PIECE_CHARS // 2, limit)
            for pattern in CUTS
        )
        stop = next((match.end() for match in matches if match), limit)
        yield text[start:stop]
        start = stop
    yield text[start:]


def _normalize_char(char: str) -> str:
    """Lowercase a character, normalizing full-width, circled and other styled variants with NFKC."""
    normalized = unicodedata.normalize("NFKC", char)
    return (normalized if len(normalized) == 1 else char).lower()[0]


def _find_letter_spacing(word_char: np.ndarray) -> np.ndarray:
    """Return a mask of the short, equal-width gaps between three or more isolated letters or leet characters."""
    isolated_idx = np.flatnonzero(word_char & ~_lag(word_char) & ~_lead(word_char))
    widths = np.diff(isolated_idx) - 1
    is_evenly_spaced = (np.diff(widths, prepend=0) == 0) | (
        np.diff(widths, append=0) == 0
    )
    gaps = np.flatnonzero(is_evenly_spaced & (widths <= MAX_GAP))
    return _ranges_to_mask(isolated_idx[gaps] + 1, widths[gaps], len(word_char))


def _find_decorative_symbols(in_run: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Return a mask of the runs of identical leet characters that are not enclosed by letters."""
    starts, ends = np.flatnonzero(in_run != _lag(in_run)).reshape(-1, 2).T
    is_decorative = ~(letter[starts - 1] & letter[ends])
    return _ranges_to_mask(
        starts[is_decorative], (ends - starts)[is_decorative], len(in_run)
    )


def _ranges_to_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts, lengths)] = True
    return mask


def _near(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return a mask of the candidates connected to an anchor by a short, contiguous run of candidates."""
    for _ in range(HISTORY):
        anchors = anchors | (candidates & (_lag(anchors) | _lead(anchors)))
    return anchors & candidates


def _lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.roll(values, offset)


def _lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.roll(values, -offset)


def _encode_symbols(code_points: np.ndarray) -> np.ndarray:
    non_ascii = 27 + code_points % (2**SYMBOL_BITS - 27)
    return np.where(
        code_points <= BREAK,
        0,
        np.where(code_points <= ord("z"), code_points - (ord("a") - 1), non_ascii),
    )


def _advance_histories(histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Shift one symbol into each history, resetting the history at word boundaries."""
    return (
        (histories << SYMBOL_BITS | symbols) & (2 ** (HISTORY * SYMBOL_BITS) - 1)
    ) * (symbols > 0)


def _ngram_table_indices(
    ngrams: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash table indices of each history of the given length, and of that history plus the last symbol."""
    suffixes = ngrams & (2 ** ((length + 1) * SYMBOL_BITS) - 1)
    keys = (
        (suffixes >> SYMBOL_BITS) * HASH_MULTIPLIER + 2 * length,
        suffixes * HASH_MULTIPLIER + 2 * length + 1,
    )
    return tuple(key * HASH_MULTIPLIER >> (32 - TABLE_BITS) for key in keys)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(2**TABLE_BITS, np.int64)
    chunk_arrays = (
        _chunk_texts(texts).flatten()
        for batch in batches
        for texts in slice_by_bytes(batch["text"])
    )
    for lattice in (
        Lattice(part) for chunks in chunk_arrays for part in slice_by_bytes(chunks)
    ):
        histories = np.zeros_like(lattice.symbols)
        is_excluded = lattice.is_disguised | _lead(lattice.is_disguised)
        for _ in range(HISTORY):
            histories = _lag(_advance_histories(histories, lattice.symbols))
            is_excluded |= _lag(is_excluded)
        ngrams = (histories << SYMBOL_BITS | lattice.symbols) * ~is_excluded
        ngrams, counts = np.unique(ngrams, return_counts=True)
        for length in range(HISTORY + 1):
            for buckets in _ngram_table_indices(ngrams, length):
                np.add.at(table, buckets, counts * (ngrams > 0))
    buckets = np.flatnonzero(table)
    yield pa.record_batch({"cell": buckets.astype(np.int32), "count": table[buckets]})


def _find_ambiguous_spans(
    lattice: Lattice, ambiguous_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of ambiguous spans, including the trailing columns needed for paths to converge."""
    is_span_start = np.r_[True, np.diff(ambiguous_idx) > HISTORY]
    starts = ambiguous_idx[is_span_start]
    ends = ambiguous_idx[np.roll(is_span_start, -1)] + HISTORY + 1
    num_parts = -((starts - ends) // MAX_STRETCH)
    part_idx = concat_ranges(np.zeros_like(num_parts), num_parts)
    starts = np.repeat(starts, num_parts) + MAX_STRETCH * part_idx
    ends = np.repeat(ends, num_parts)

    # All paths converge at an unambiguous word boundary, so move each split back to the nearest one, if any.
    splits = np.flatnonzero(part_idx)
    lookback = starts[splits, None] - 1 - np.arange(MAX_STRETCH // 2)
    starts[splits] -= (
        (lattice.plain[lookback] == BREAK) & ~lattice.is_doubtful[lookback]
    ).argmax(axis=1)
    ends[splits - 1] = starts[splits]
    return starts, ends - starts


def _argmin_by_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each distinct state, breaking ties by first occurrence."""
    order = np.argsort(states, kind="stable")
    is_group_start = np.r_[True, np.diff(states[order]) > 0]
    group_ids = np.cumsum(is_group_start) - 1
    costs = costs[order]
    min_idx = np.flatnonzero(
        costs == np.minimum.reduceat(costs, np.flatnonzero(is_group_start))[group_ids]
    )
    return order[min_idx[np.r_[True, np.diff(group_ids[min_idx]) > 0]]]
