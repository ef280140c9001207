"""Render conversations as training text with a loss mask, using a compiled chat template."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from clicktide.functions.arrow import map_records
from clicktide.llm.columnar import sanitize_text
from clicktide.llm.template_compiler import compile_template
from clicktide.operators import ordered

# ChatML format: special tokens, chat template, and a regex that matches a single turn.
CHATML_MARKERS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
CHATML = r"""
{%- for message in messages -%}
    {{ '<|im_start|>' ~ message.role ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ '<|im_end|>\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ '<|im_start|>assistant\n' }}{% endif -%}
"""
CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

SEGMENT_SCHEMA = "conv_id long, position long, is_last boolean, formatted string, loss_spans array<struct<start: long, end: long>>"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

# Maximum number of segments the audit buffers to check whether a conversation is complete.
MAX_BUFFERED_SEGMENTS = 1024


def format_conversations(
    turns: DataFrame,
    template: str = CHATML,
    *,
    control_strings: Sequence[str] = CHATML_MARKERS,
    add_generation_prompt: bool = False,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Render each row of ``conv_id``, ``turn``, ``role`` and ``text`` as one segment.

    Concatenating the ``formatted`` segments by zero-based ``position`` gives the full conversation. ``loss_spans``
    holds the character ranges of a segment that fall inside the template's ``generation`` tags. No task needs an
    entire conversation, so very large ones are distributed across tasks. Roles and texts are escaped and passed
    to the template as ``message.role`` and ``message.content``, along with ``add_generation_prompt`` and
    ``constants``.

    Rows are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are kept as separate
    turns. Null roles and texts are treated as empty strings, texts are never split or truncated, and rows with a
    null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    if any(
        len(control) < 2 or {"\\", "&"} & set(control) for control in control_strings
    ):
        raise ValueError(
            "a control string needs two characters or more, and neither a backslash nor an ampersand"
        )
    render = compile_template(
        template, {**(constants or {}), "add_generation_prompt": add_generation_prompt}
    )

    def render_segment(row: dict) -> dict:
        role = escape(row["role"], control_strings).replace("\n", r"\n")
        message = {"role": role, "content": escape(row["text"], control_strings)}
        metadata = {
            "conv_id": row["conv_id"],
            "position": row["number"] - 1,
            "is_last": row["has_next"] is None,
        }
        rendered = render(message, metadata["position"], metadata["is_last"])
        return {
            **metadata,
            "formatted": rendered.text,
            "loss_spans": rendered.generated,
        }

    messages = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    numbered = ordered.running(
        messages,
        keys=["conv_id"],
        order=[col("turn").isNull().cast("int"), coalesce("turn", lit(0))],
        ties=["role", "text"],
        number=ordered.count(),
        has_next=ordered.next_value(lit(True)),
    )
    return map_records(
        numbered.drop("turn"), lambda rows: map(render_segment, rows), SEGMENT_SCHEMA
    )


def join_segments(segments: DataFrame, max_turns: int = 1024) -> DataFrame:
    """Concatenate segments into one row per conversation, with its ``formatted`` text and ``loss_spans``.

    Conversations longer than ``max_turns`` are split into multiple rows, indexed by a zero-based ``part`` column.
    """
    window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shifted = transform(
        "loss_spans",
        lambda span: struct(
            *[(span[key] + col("shift")).alias(key) for key in ("start", "end")]
        ),
    )
    return (
        segments.withColumn("part", floor(col("position") / max_turns))
        .withColumn("shift", coalesce(F.sum(length("formatted")).over(window), lit(0)))
        .groupBy("conv_id", "part")
        .agg(
            sort_array(
                collect_list(struct("position", "formatted", shifted.alias("spans")))
            ).alias("turns")
        )
        .withColumns(
            {
                "formatted": concat_ws("", "turns.formatted"),
                "loss_spans": flatten("turns.spans"),
            }
        )
        .drop("turns")
    )


def escape(text: str, control_strings: Sequence[str] = CHATML_MARKERS) -> str:
    r"""Double all backslashes and insert ``\&`` into each control string, so the text cannot inject a turn."""
    text = text.replace("\\", "\\\\")
    for control in control_strings:
        while control in text:
            text = text.replace(control, rf"{control[0]}\&{control[1:]}")
    return text


def unescape(text: str) -> str:
    """Restore an escaped role or text to its original value."""
    return re.sub(
        r"\\([\\&n])", lambda match: {"\\": "\\", "&": "", "n": "\n"}[match[1]], text
    )


def audit_chatml(segments: DataFrame) -> DataFrame:
    """Parse ChatML segments and return the sizes and digests of each conversation's turns and loss spans.

    ``turns_sha256`` hashes every role and text, each followed by a newline; ``loss_chars`` and ``loss_sha256`` cover
    the unescaped text in the loss spans. Conversations that are complete, contiguous and fit the buffer are hashed
    map-side. The rest are shuffled by ``conv_id`` and, because SHA-256 is sequential, each is streamed through a
    single task one segment at a time.
    """

    def digest_map_side(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            buffered = list(islice(group, MAX_BUFFERED_SEGMENTS))
            if buffered[-1]["is_last"] and all(
                row["position"] == i for i, row in enumerate(buffered)
            ):
                yield {
                    "conv_id": conv_id,
                    "digest": _digest_conversation(conv_id, buffered),
                }
            else:
                yield from chain(buffered, group)

    def digest_reduce_side(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            first = next(group)
            yield first["digest"] or _digest_conversation(
                conv_id, chain([first], group)
            )

    partial_results = map_records(
        segments, digest_map_side, f"{SEGMENT_SCHEMA}, digest struct<{DIGEST_SCHEMA}>"
    )
    shuffled = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return map_records(shuffled, digest_reduce_side, DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segment in segments:
        formatted = segment["formatted"]
        counts["formatted_chars"] += len(formatted)
        for role, text in CHATML_TURN.findall(formatted):
            counts["n_turns"] += 1
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        for span in segment["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
