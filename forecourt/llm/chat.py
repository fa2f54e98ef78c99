"""Format conversations as training text with a loss mask, in a format that can be parsed back losslessly.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    floor,
    inline_outer,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from forecourt.llm.chat_layouts import LAYOUTS, Layout, normalize_turns

ESCAPE = "\N{SYMBOL FOR ESCAPE}"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, role, `role_end`, text, `turn_end`.

    If a role or text contains one of these markers or a `reserved` string, ESCAPE is inserted after the first
    character of the match, so content cannot inject a turn or a special token. ESCAPE itself is doubled.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        markers = self._markers()
        if any(
            len(token) < 2 or ESCAPE in token for token in (*markers, *self.reserved)
        ):
            raise ValueError(
                f"Control strings need at least two characters, none of them {ESCAPE}."
            )
        has_nested_marker = sum(
            marker in other for marker in markers for other in markers
        ) > len(markers)
        suffixes = tuple(
            marker[i:] for marker in markers for i in range(1, len(marker))
        )
        if has_nested_marker or any(marker.startswith(suffixes) for marker in markers):
            raise ValueError("No marker may hold another, or end as one begins.")

    def escape(self, text: Column) -> Column:
        """Escape all control strings in `text`."""
        control_pattern = "|".join(
            map(re.escape, (ESCAPE, *self._markers(), *self.reserved))
        )
        return regexp_replace(text, f"(?s)(?={control_pattern}).", f"$0{ESCAPE}")

    def unescape(self, escaped: Column) -> Column:
        """Restore the original text from the output of `escape`."""
        return regexp_replace(escaped, f"(?s){ESCAPE}(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of `role` and `text`."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = substring_index(
                substring_index(rendered_turn, self.role_end, 1), self.turn_start, -1
            )
            content = substring_index(rendered_turn, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(content).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end


DEFAULT_TEMPLATE = ChatTemplate()


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert message rows (`conv_id`, `turn`, `role`, `text`) to input records for `format_chats`."""
    return messages.selectExpr(
        "conv_id",
        "turn AS position",
        "struct(string(role) role, string(text) text) AS record",
    )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Sequence[Layout] = LAYOUTS,
    positions_per_part: int | None = None,
) -> DataFrame:
    """Return the formatted `text`, `loss_spans` and `n_unmapped` (count of records with no turns) per `conv_id`.

    See `normalize_turns` for the schema of `records`. Each span holds the `start` and `end` UTF-8 byte offsets of
    a trained role's content. Turns are ordered by `position` (nulls last), then by index within the record, role
    and text. Duplicate rows produce duplicate turns, and all rows with a null `conv_id` form one conversation.
    Requires a single shuffle.

    Each text is a single value that must fit in one task's memory. If conversation length is unbounded, set
    `positions_per_part` to split conversations and get one row per `part`.
    """
    part_columns = (
        {"part": floor(col("position") / positions_per_part)}
        if positions_per_part
        else {}
    )
    keys = ["conv_id", *part_columns]
    normalized = normalize_turns(records, layouts).withColumns(part_columns)
    turns = normalized.select(
        *keys, "position", posexplode_outer("turns").alias("place", "turn")
    )
    header = concat(
        lit(template.turn_start),
        template.escape(col("turn.role")),
        lit(template.role_end),
    )
    turn_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("position"), "place", "turn"
    )
    rendered = (
        turns.repartition(*keys)
        .withColumn("head", header)
        .withColumn(
            "written",
            concat("head", template.escape(col("turn.text")), lit(template.turn_end)),
        )
        .withColumn(
            "end",
            F.sum(octet_length("written")).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    content_span = struct(
        expr("end - octet_length(written) + octet_length(head) AS start"),
        (col("end") - len(template.turn_end.encode())).alias("end"),
    )
    is_trained_role = col("turn.role").isin(*template.trained_roles)
    return rendered.groupBy(*keys).agg(
        concat_ws("", sort_array(collect_list(struct("end", "written"))).written).alias(
            "text"
        ),
        sort_array(collect_list(when(is_trained_role, content_span))).alias(
            "loss_spans"
        ),
        count_if(isnull("turn")).alias("n_unmapped"),
    )


def extract_masked_texts(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Explode to one row per loss span, replacing `text` and `loss_spans` with `start` and unescaped `masked` text.

    Both new columns are null for conversations with no spans.
    """
    spans = chats.withColumn("text", col("text").cast("binary")).select(
        "*", inline_outer("loss_spans")
    )
    masked = template.unescape(
        expr("string(substring(text, int(start) + 1, int(end - start)))")
    )
    return spans.withColumn("masked", masked).drop("text", "loss_spans", "end")
