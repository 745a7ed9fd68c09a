"""Format conversations as training text, with the spans over which the loss is computed."""

import re
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlebook.llm.chat_template import Turn, compile_template
from spindlebook.llm.columns import sanitize_utf8
from spindlebook.operators.groups import Groups
from spindlebook.operators.running import Lead, RowNumber

RENDERED_TYPE = (
    "struct<text: string, loss_spans: array<struct<start: bigint, end: bigint>>>"
)
RENDERED_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class ChatFormat:
    """A compiled chat template and its reserved control strings.

    To prevent turn injection, control strings in message text are matched case-insensitively and escaped with a
    backslash after the first character, even if backslashes are already there. All other text is unchanged. Roles are
    percent-encoded.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str],
        constants: Mapping[str, str | int] | None = None,
    ):
        if not control_strings or any(
            len(control) < 2 or "\\" in control for control in control_strings
        ):
            raise ValueError(
                "There must be control strings, each of two characters or more and without a backslash."
            )
        self.template = compile_template(source, constants)
        escape_pattern = "|".join(
            rf"(?<={re.escape(control[0])})(?=\\*{re.escape(control[1:])})"
            for control in control_strings
        )
        self._gap = re.compile(escape_pattern, re.IGNORECASE)
        self._filled_gap = re.compile(rf"(?:{escape_pattern})\\", re.IGNORECASE)

    def escape(self, text: str) -> str:
        return self._gap.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._filled_gap.sub("", text) if "\\" in text else text

    def render(self, messages: Sequence[dict]) -> tuple[str, list[tuple[int, int]]]:
        """Render consecutive messages to text and loss spans. Each needs `index0`, `is_last`, `role` and `text`."""
        return self.template.render(
            Turn(
                quote(msg["role"]),
                self.escape(msg["text"]),
                msg["index0"],
                msg["index0"] == 0,
                msg["is_last"],
            )
            for msg in messages
        )


def format_conversations(
    messages: DataFrame,
    chat_format: ChatFormat,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render conversations as rows of `conv_id`, zero-based `part`, `is_last_part`, `text` and `loss_spans`.

    Loss spans are [`start`, `end`) code point offsets. Each conversation produces one row unless it has more than
    `turns_per_part` turns, in which case it is split so that no task has to hold all of it in memory. Concatenating
    the parts gives the full text.

    Messages are ordered by turn, nulls first, with ties broken by role and text. Duplicate rows are all rendered. A
    null role or text is treated as empty, and rows with a null ID form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    sanitized_df = messages.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        sanitize_utf8(role_col).alias("role"),
        sanitize_utf8(text_col).alias("text"),
        # Salt with the source partition ID so that duplicate rows can be spread across tasks.
        F.spark_partition_id().alias("origin"),
    )
    conversations = Groups.of(
        sanitized_df,
        ["conv_id"],
        ["turn", "role", "text", "origin"],
        size=messages.count(),
    )
    numbered_df = conversations.with_running(
        place=RowNumber(), goes_on=Lead(F.lit(True))
    ).rows
    numbered_df = numbered_df.withColumns(
        {"index0": F.col("place") - 1, "is_last": F.col("goes_on").isNull()}
    )
    parts = numbered_df.groupBy(
        "conv_id", F.floor(F.col("index0") / turns_per_part).alias("part")
    ).agg(
        F.max("is_last").alias("is_last_part"),
        F.sort_array(
            F.collect_list(F.struct("index0", "is_last", "role", "text"))
        ).alias("messages"),
    )

    def render_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [chat_format.render(part.as_py()) for part in batch],
                RENDERED_ARROW_TYPE,
            )

    rendered_df = parts.withColumn(
        "rendered", F.arrow_udf(render_batches, RENDERED_TYPE)("messages")
    )
    return rendered_df.select("conv_id", "part", "is_last_part", "rendered.*")
