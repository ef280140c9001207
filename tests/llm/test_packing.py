"""Tests that packed sequences round-trip exactly to the tokenizer's token IDs."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from clicktide.llm import queries
from clicktide.llm.packing import (
    PackingConfig,
    balance_steps,
    fill_windows,
    pack_documents,
    sequence_pieces,
)
from clicktide.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import make_df

TRICKY_TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    "it 's it's <|endoftext|>x <|ENDOFTEXT|>",
    "e \u0301é ΟΔΟΣ Σ",
    "   \x1c 12.5",
]


def reference_token_ids(
    texts: list[str | None], tokenizer_path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or queries.standard_tokenizer())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_with_word_cache_matches_tokenizer(name):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"]) / name
    rng = random.Random(8)
    encoder = TextEncoder(
        tokenizer_path.read_text(encoding="utf-8"), max_remembered_words=300
    )
    batches = [[""], TRICKY_TEXTS] + [
        [generate_text(rng, 200) for _ in range(3)] for _ in range(5)
    ]
    encoded = [
        ids.tolist() for texts in batches for ids in encoder.encode(pa.array(texts))
    ]
    assert encoded == reference_token_ids(sum(batches, []), str(tokenizer_path))


@settings(deadline=None)
@given(st.lists(st.integers(1, 90), max_size=60))
def test_each_token_is_packed_once_and_windows_are_full(lengths):
    windows = fill_windows(lengths, (4, 8, 32))
    tokens = sorted(
        (doc, start + offset)
        for w in windows
        for length, doc, start in w.pieces
        for offset in range(length)
    )
    assert tokens == [
        (doc, pos) for doc, length in enumerate(lengths) for pos in range(length)
    ]
    assert sum(window.size for window in windows) - len(tokens) < 4
    assert all(
        sum(piece.length for piece in window.pieces) == window.size
        for window in windows[:-1]
    )

    steps = balance_steps(windows, 64)
    assert sorted(map(id, sum(steps, []))) == sorted(map(id, windows))
    assert all(sum(window.size for window in step) == 64 for step in steps[:-1])


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    windows = fill_windows([3, 11, 5, 4, 1], (4, 8, 16))
    assert [(w.size, [piece.doc for piece in w.pieces]) for w in windows] == [
        (16, [1, 2]),
        (4, [3]),
        (4, [0, 4]),
    ]


def test_steps_have_similar_attention_costs():
    rng = random.Random(9)
    windows = fill_windows(
        [int(rng.lognormvariate(6.5, 1)) + 1 for _ in range(3000)],
        PackingConfig().tiers,
    )
    costs = [
        sum(window.attention_cost for window in step)
        for step in balance_steps(windows, 2**16)[:-1]
    ]
    assert max(costs) < 1.1 * min(costs)


def test_edge_case_rows_round_trip(spark):
    rng = random.Random(10)
    rows = list(
        enumerate(
            [
                None,
                *TRICKY_TEXTS,
                generate_text(rng, 50_000),
                *(generate_text(rng, size) for size in range(60)),
            ]
        )
    )
    rows += [rows[-1], (None, "no id")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "section", "start"
    )
    config = PackingConfig(tiers=(16, 64), step_tokens=256, pool_tokens=2000)
    section = col("doc_id") / 20
    sequences = pack_documents(
        docs, queries.standard_tokenizer(), end_id=2, layout=config, section=section
    )

    tokens, sequence_lengths = Counter(), Counter()
    for piece in records(sequence_pieces(sequences), ["sequence_id", "offset"]):
        ids = piece["input_ids"]
        assert (
            piece["offset"]
            == sequence_lengths[piece["sequence_id"]]
            <= piece["context_size"] - len(ids)
        )
        assert piece["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{piece['length']}I", *ids)
        )
        assert piece["section"] == (
            None if piece["doc_id"] is None else piece["doc_id"] // 20
        )
        sequence_lengths[piece["sequence_id"]] += len(ids)
        tokens.update(
            (piece["doc_id"], *indexed_token)
            for indexed_token in enumerate(ids, piece["start"])
        )
    doc_ids, texts = zip(*rows)
    assert tokens == Counter(
        (doc, *indexed_token)
        for doc, ids in zip(doc_ids, reference_token_ids(texts))
        for indexed_token in enumerate([*ids, 2])
    )


def test_empty_table(spark):
    assert pack_documents(
        make_documents_df(spark, []), queries.standard_tokenizer(), end_id=2
    ).isEmpty()


def test_query_matches_reference_token_ids(spark, small_shop):
    docs = records(queries.read_table(spark, small_shop, "documents"))
    expected_ids = {
        doc["doc_id"]: [*ids, 2]
        for doc, ids in zip(docs, reference_token_ids([doc["text"] for doc in docs]))
    }
    actual_ids = defaultdict(list)
    sequence_lengths = Counter()
    for piece in records(
        queries.packed_documents(spark, small_shop), ["doc_id", "start"]
    ):
        piece_ids = expected_ids[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{len(piece_ids)}I", *piece_ids)
        )
        assert piece["doc_tokens"] == len(expected_ids[piece["doc_id"]])
        actual_ids[piece["doc_id"]] += piece_ids
        sequence_lengths[piece["sequence_id"]] += len(piece_ids)
    assert actual_ids == expected_ids
    assert (
        sum(length not in PackingConfig().tiers for length in sequence_lengths.values())
        <= 1
    )
