"""Find text spans that match regex patterns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


@dataclass(frozen=True)
class Finder:
    """Selects the leftmost non-overlapping matches of ``pattern``, then filters them with the ``accept`` predicate.

    ``hint`` is an RE2 prefilter that must match every text containing a valid match; it defaults to ``pattern``.
    It runs in native code, so most texts skip the slower search for match offsets.
    """

    kind: str
    pattern: str
    hint: str | None = None
    accept: Callable[[regex.Match], bool] = bool


def find_spans(
    texts: pa.Array, finders: Sequence[Finder]
) -> Iterator[tuple[int, Finder, int, int]]:
    """Yield ``(text index, finder, start, end)`` for each match. Offsets are in code points and end-exclusive."""
    prefilters = [finder.hint or finder.pattern for finder in finders]
    candidate_indices = _find_matching_indices(
        texts, "|".join(f"(?:{prefilter})" for prefilter in prefilters)
    )
    texts = texts.take(candidate_indices)
    for finder, prefilter in zip(finders, prefilters):
        pattern = regex.compile(finder.pattern, regex.ASCII)
        for index in _find_matching_indices(texts, prefilter):
            for match in filter(finder.accept, pattern.finditer(texts[index].as_py())):
                yield int(candidate_indices[index]), finder, *match.span()


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
