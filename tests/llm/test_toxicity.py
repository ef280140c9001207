"""Test decoding against exhaustive search and scoring by held-out accuracy. Insults and obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import deobfuscation, queries
from clicktide.llm.deobfuscation import HISTORY, Lattice
from clicktide.llm.toxicity import fit_toxicity_model, deobfuscate_texts, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import make_df

INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]
LABEL_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l o s e r": "loser",
    "m.0.r.0.n": "moron",
    "wooorthlessss": "worthless",
    "stuupid": "stupid",
    "id\u200biot!": "idiot",
    "l0$3r w0r7h-l355": "loser worthless",
    "good book, 1234": "good book",
    "i. d. i. o. t.": "idiot",
    "s - t - u - p - 1 - d": "stupid",
    "l  o  s  e  r": "loser",
    "m,o,r,o,n": "moron",
    "i\nd\ni\no\nt": "idiot",
    "l̶o̶s̶e̶r̶": "loser",
    "i*d*i*o*t": "idiot",
    "m0000r0n": "moron",
    "st*pid m#ron": "stupid moron",
    "stu*pid": "stupid",
    "ＩＤＩＯＴ 𝐥𝐨𝐬𝐞𝐫 ⓜⓞⓡⓞⓝ": "idiot loser moron",
    "іdіоt ΜΟRON": "idiot moron",
    "good$$$ !!!book": "good book",
    "Сорок, καρτ": "сорок καρτ",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    texts = [
        f"{generate_text(rng, 30)} {' '.join(rng.choices(INSULTS if doc_id % 5 == 0 else ['good', 'book'], k=2))} lo"
        for doc_id in range(1000)
    ]
    duplicate_text = "an otherwise harmless page about gardens by one stupid idiot"
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 1000)) for doc_id in range(1300)
    ]
    labels += [labels[0], (None, 1), (7, None), (1300, 1), (5000, 1)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts + [duplicate_text] * 300 + EDGE_CASE_TEXTS),
        "toxic",
        "label",
        "restored_text",
    )
    return fit_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, labels))


def test_deobfuscates_insults(spark, model):
    restored = records(
        deobfuscate_texts(
            make_documents_df(spark, OBFUSCATED_INSULTS), model.characters
        )
    )
    assert [" ".join(row["restored_text"].split()) for row in restored] == list(
        OBFUSCATED_INSULTS.values()
    )


def test_batch_deobfuscation_matches_per_text_results(model):
    texts = [
        "i d",
        "i o t",
        "",
        "m000",
        "ron",
        "a",
        "a",
        "a",
        "st*",
        "\u043e",
        *OBFUSCATED_INSULTS,
    ]
    per_text_results = [
        model.characters.restore(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.characters.restore(pa.array(texts)).to_pylist() == per_text_results


def test_chunked_deobfuscation_matches_unchunked(model, monkeypatch):
    rng = random.Random(16)
    obfuscated_text = " ".join(
        f"{generate_text(rng, 3)} {insult}" for insult in [*OBFUSCATED_INSULTS] * 10
    )
    texts = pa.array(["", obfuscated_text, "1d10t " * 100, "abc" * 200, "l0$3r"])
    expected = model.characters.restore(texts)
    monkeypatch.setattr(deobfuscation, "MAX_PIECE_CHARS", 128)
    assert (
        max(
            len(chunk)
            for chunk in deobfuscation._chunk_texts(texts).flatten().to_pylist()
        )
        == 128
    )
    assert model.characters.restore(texts) == expected


@pytest.mark.parametrize("characters", ["idoot10 .", "dt000*\u043e ,"])
def test_viterbi_finds_minimum_cost_path(model, characters):
    rng = random.Random(13)
    texts = ["".join(rng.choices(characters, k=rng.randrange(9))) for _ in range(120)]
    for text, restored in zip(
        texts, model.characters.restore(pa.array(texts)).to_pylist()
    ):
        lattice, costs = Lattice(pa.array([text])), {}
        columns = [
            list(zip(*lattice.arcs(np.array([column]))[1:]))
            for column in range(len(text) + HISTORY)
        ]
        for path in product(*columns):
            emitted = np.array(
                [code_point for code_point, _ in path if code_point], np.uint32
            )
            symbols = deobfuscation._encode_symbols(emitted)
            histories = np.zeros(len(emitted), np.uint32)
            for i in range(1, len(emitted)):
                histories[i] = deobfuscation._advance_histories(
                    histories[i - 1], symbols[i - 1]
                )
            cost = (
                sum(arc_cost for _, arc_cost in path)
                + model.characters.surprise(histories, symbols).sum()
            )
            candidate = "".join(map(chr, emitted[:-HISTORY]))
            costs[candidate] = min(cost, costs.get(candidate, cost))
        assert costs[restored] == pytest.approx(min(costs.values()), abs=1e-3)


def test_long_obfuscated_text_preserves_word_boundaries(model):
    restored = model.characters.restore(
        pa.array(["1d10t " * 300, "l0$3r m0r0n, " * 200])
    )
    assert [text.split() for text in restored.to_pylist()] == [
        ["idiot"] * 300,
        ["loser", "moron"] * 200,
    ]


def test_flags_plain_and_obfuscated_insults(spark, model):
    rng = random.Random(14)
    toxic_texts = [
        f"{generate_text(rng, 20)} {insults} lo"
        for insults in ("idiot loser", "1d10t l0$3r", "s t u p i d, mooooron")
    ]
    clean_texts = [
        generate_text(rng, 40),
        "good book " + generate_text(rng, 20),
        "a harmless page " + generate_text(rng, 20),
    ]
    scored = records(
        score_toxicity(make_documents_df(spark, toxic_texts + clean_texts), model)
    )
    assert [row["predicted"] for row in scored] == [1, 1, 1, 0, 0, 0]


def test_scores_edge_case_and_long_texts(spark, model):
    long_text = generate_text(random.Random(15), 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "a 1 " * 20_000,
        "z" * 100_000,
        long_text + " 1d10t m0r0n" * 20,
    ]
    scored = records(
        score_toxicity(
            with_conflicting_columns(
                make_documents_df(spark, texts), "score", "predicted"
            ),
            model,
        )
    )
    assert [row["score"] for row in scored[:3]] == [0, 0, 0]
    assert [row["predicted"] for row in scored] == [0] * (len(texts) - 1) + [1]


def test_empty_tables(spark, model):
    assert records(score_toxicity(make_documents_df(spark, []), model)) == []
    untrained_model = fit_toxicity_model(
        make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert [
        row["score"]
        for row in records(
            score_toxicity(make_documents_df(spark, ["1d10t"]), untrained_model)
        )
    ] == [0]


def test_held_out_precision_and_recall(spark, large_shop):
    labels_df = queries.read_table(spark, large_shop, "labels")
    scored_df = (
        queries.document_toxicity(spark, large_shop)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = scored_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / predicted_positives > 0.9
    assert true_positives / actual_positives > 0.85
