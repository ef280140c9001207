"""Encode texts as token ids, caching the result for each distinct word."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clicktide.llm.columnar import to_list_array, offsets, slice_by_bytes, split_words

# About 50 MB of words and their token ids per worker.
MAX_CACHED_WORDS = 1_250_000
WORDS_PER_CALL = 256

# A tokenizer that preserves whitespace, or merges across it, gives different ids when this is encoded word by word.
PROBE_TEXT = " It's one of the\t(2)  tests.\n\nNew York, in the end \r\n"


class TextEncoder:
    """Encodes texts using a ``tokenizers`` definition, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, texts are encoded word by word and each word's ids are cached. That is
    several times faster, because most words in a corpus are repeats. Other tokenizers encode each text whole.
    """

    def __init__(
        self, tokenizer_json: str, max_remembered_words: int = MAX_CACHED_WORDS
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_words = max_remembered_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        self._by_word = (
            self._encode_texts([PROBE_TEXT]).flatten()
            == self._encode_words(PROBE_TEXT.split()).flatten()
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if self._by_word:
            words, text_indices = split_words(texts)
            words = words.dictionary_encode()
            word_offsets = np.searchsorted(text_indices, np.arange(1, len(texts)))
            token_ids = self._recall(words.dictionary).take(words.indices)
            split_offsets = token_ids.offsets.to_numpy()[word_offsets]
            pa.default_memory_pool().release_unused()
        else:
            token_ids = pa.concat_arrays(
                [
                    self._encode_texts(chunk.to_pylist())
                    for chunk in slice_by_bytes(texts)
                ]
            )
            split_offsets = token_ids.offsets.to_numpy()[1:-1]
        return np.split(token_ids.flatten().to_numpy(), split_offsets)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses.

        A full cache evicts its newer half, since frequent words tend to appear early.
        """
        if len(self._words) > self._max_words:
            self._words, self._word_ids = (
                self._words[: self._max_words // 2],
                self._word_ids[: self._max_words // 2],
            )
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid().to_numpy(zero_copy_only=False)
        )

        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        new_words = words.filter(is_miss).cast(pa.string())
        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + WORDS_PER_CALL]
            for start in range(0, len(word_list), WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, batches)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return to_list_array(
            np.array(encoding.ids, np.int32),
            np.array(encoding.word_ids, np.int64),
            len(words),
        )

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        token_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        list_offsets = offsets(np.array([len(row) for row in token_ids])).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            list_offsets, np.fromiter(chain.from_iterable(token_ids), np.int32)
        )
