"""Run the corpus operators with their standard parameters on a directory of ``<name>.parquet`` tables.

Each query reads its whole table and summarizes the operator's output as metrics and digests that are easy to compare.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    get,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from clicktide.llm.curriculum import STANDARD_CURRICULUM, plan_mix, word_count
from clicktide.llm.inner_product import quantize, top_inner_products
from clicktide.llm.language_id import fit_language_model, identify_languages
from clicktide.llm.learning import held_out
from clicktide.llm.packing import pack_documents, sequence_pieces
from clicktide.llm.pii import STRICT_FINDERS, find_personal_data, fit_pii_model
from clicktide.llm.pii_examples import generate_synthetic_examples
from clicktide.llm.repetition import apply_repetition_rules
from clicktide.llm.secret_ledger import GENERIC_RULES, BlobLedger, scan_secrets
from clicktide.llm.simhash import near_duplicate_groups
from clicktide.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from clicktide.storage import materialize, create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_tokenizer(folder: str | None = None) -> str:
    """Return the path of the standard tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def standard_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir``, excluding the labels of the 20% holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics per document. Documents with under 10 words or over 20% repeated words always fail."""
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return apply_repetition_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        *("repeat_chars", "n_maximal_repeats", "longest_repeat"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, starting from an empty ledger."""
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"),
        BlobLedger(spark, create_scratch_folder(spark).path),
    )
    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_findings = F.filter("findings", lambda span: span["kind"].isin(kinds))
    return scanned.select(
        "doc_id", *_span_report(col("findings"), generic_findings, kinds), "blob_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "family_pred"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocation in the standard curriculum, range-sorted by its first ``position``."""
    sizes = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    return (
        plan_mix(sizes, STANDARD_CURRICULUM, size=col("size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            get("positions", 0).alias("position"),
        )
        .orderBy(asc_nulls_last("position"), "doc_id")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 4096 tokens and return the location of each document piece."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"),
        standard_tokenizer(),
        end_id=END_OF_DOCUMENT,
    )
    return sequence_pieces(sequences).drop("section", "input_ids")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using a model trained on the synthetic examples."""
    annotated = find_personal_data(
        read_table(spark, data_dir, "documents"),
        fit_pii_model(generate_synthetic_examples(spark)),
    )
    verified = F.filter("pii_spans", lambda span: span["verified"])
    return annotated.select(
        "doc_id",
        *_span_report(
            col("pii_spans"), verified, [rule.kind for rule in STRICT_FINDERS]
        ),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with the standard model."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        standard_toxicity_model(spark, data_dir),
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose ID is a multiple of 50, return the top five other embeddings by inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and group, using 3-word shingles and a maximum Hamming distance of 2."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _span_report(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build columns for the per-kind counts and digest of ``base_spans``, and the serialized list of all ``spans``."""

    def serialize_spans(span_array: Column) -> Column:
        entries = transform(
            span_array,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]


REPETITION_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM numbered
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words
FROM texts LEFT JOIN covered USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, p.vec_id, list_inner_product(q.vector, p.vector)::BIGINT AS score
    FROM vectors q JOIN vectors p ON q.vec_id <> p.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
