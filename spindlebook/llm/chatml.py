"""The ChatML format, and a round-trip audit that checks formatted conversations for lost or injected content."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spindlebook.llm.chat import ChatFormat

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start + message.role + "\n" }}
    {%- if message.role == "assistant" -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ turn_end + "\n" }}
{%- endfor -%}
{% if add_generation_prompt %}{{ turn_start + "assistant\n" }}{% endif -%}
"""
TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
AUDITS_PER_BATCH = 10_000


def build_chatml_format(add_generation_prompt: bool = False) -> ChatFormat:
    """Build the ChatML format with loss on assistant content. `add_generation_prompt` appends an open assistant turn."""
    constants = {
        "turn_start": TURN_START,
        "turn_end": TURN_END,
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatFormat(TEMPLATE, (TURN_START, TURN_END), constants)


def audit_chatml(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums using only the output of `format_conversations`.

    `turns_sha256` hashes the role and text of each of the `n_turns`, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Hashing is sequential, so the parts of a multi-part
    conversation are streamed in order through a single task. Single-part conversations are not shuffled.
    """
    parts_df = formatted_df.withColumn("conv_id", F.col("conv_id").cast("bigint"))
    is_single_part = (F.col("part") == 0) & F.col("is_last_part")
    multipart_df = (
        parts_df.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts_df.where(is_single_part)
        .unionByName(multipart_df)
        .mapInArrow(_audit_batches, from_arrow_schema(AUDIT_SCHEMA))
    )


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chat_format = build_chatml_format()
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    audits = (
        _audit_conversation(conv_id, group, chat_format)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    while audit_batch := list(islice(audits, AUDITS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(audit_batch, AUDIT_SCHEMA)


def _audit_conversation(
    conv_id: int | None, parts: Iterable[dict], chat_format: ChatFormat
) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in TURN_PATTERN.findall(part["text"]):
            counts["n_turns"] += 1
            turns_digest.update(
                f"{unquote(role)}\n{chat_format.unescape(text)}\n".encode()
            )
        for span in part["loss_spans"]:
            loss_text = chat_format.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_digest.update(loss_text.encode())
    digests = {
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
