"""Render conversations as training text, with round-trip validation that it parses back into the same turns.

Uses only built-in Spark functions. The grammar is ``(opening role separator text closing)*``. Within a role or text,
``\\{open}``, ``\\{close}`` and ``\\{separator}`` escape those delimiters, and ``\\{brace}`` escapes ``\\{``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    instr,
    length,
    lit,
    nullif,
    octet_length,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from floatframe.llm.columns import select_with_barrier, text_or_empty

ESCAPE_START = "\\{"
# Sets of strings to escape, tried in order until a turn round-trips. The last level always succeeds.
ESCAPE_LEVELS = (
    (),
    ("open", "close", "separator"),
    ("brace", "open", "close", "separator"),
)


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


class ChatTemplate(NamedTuple):
    """Delimiters for a conversation turn. The closing delimiter is followed by a newline."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def _escaped_strings(self) -> dict[str, str]:
        return {
            "open": self.opening,
            "close": self.closing,
            "separator": self.separator,
            "brace": ESCAPE_START,
        }

    def escape(self, content: Column, names: tuple[str, ...]) -> Column:
        for name in names:
            content = replace(
                content,
                lit(self._escaped_strings()[name]),
                lit(f"{ESCAPE_START}{name}}}"),
            )
        return content

    def unescape(self, content: Column) -> Column:
        for name, literal in self._escaped_strings().items():
            content = replace(content, lit(f"{ESCAPE_START}{name}}}"), lit(literal))
        return content

    def header(self, role: Column) -> Column:
        return concat(lit(self.opening), role, lit(self.separator))

    def turn(self, header: Column, body: Column) -> Column:
        return concat(header, body, lit(self.closing + "\n"))

    def parse(self, rendered: Column) -> Column:
        """Parse each turn into ``role`` and ``text``. Malformed turns, e.g. with a stray delimiter, become null."""

        def parse_turn(chunk: Column) -> Column:
            start = instr(chunk, self.separator) + len(self.separator)
            stop = length(chunk) - len(self.closing)
            is_terminated = chunk.endswith("\n") & (instr(chunk, self.closing) == stop)
            role = substring_index(chunk, self.separator, 1)
            text = substring(chunk, start, stop - start)
            turn = struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )
            return when(
                is_terminated & start.between(len(self.separator) + 1, stop), turn
            )

        chunks = F.filter(
            split(rendered, _escape_regex(self.opening)),
            lambda chunk, i: (i > 0) | (chunk != ""),
        )
        return transform(chunks, parse_turn)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``header`` and ``body`` columns, using the lowest escape level that round-trips."""
    role, text = col("role"), col("text")
    candidates = []
    for names in ESCAPE_LEVELS:
        header = template.header(template.escape(role, names))
        # The parser splits on a turn's first separator only, so separators in the body need no escaping.
        body = template.escape(
            text, tuple(name for name in names if name != "separator")
        )
        round_trips = template.parse(template.turn(header, body)) == array(
            struct(role, text)
        )
        candidates.append(
            when(round_trips, struct(header.alias("header"), body.alias("body")))
        )
    chosen = coalesce(
        *candidates,
        raise_error("the markers of this template overlap each other or their escapes"),
    )
    return select_with_barrier(turns, *turns.columns, chosen=chosen).select(
        *turns.columns, "chosen.*"
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``formatted`` text and the ``loss_spans`` of ``loss_role`` messages.

    Spans have a ``start`` and ``length`` in UTF-8 bytes. Before the shuffle, each turn is rendered at increasing
    escape levels until it parses back to its source, so text that needs no escaping is unchanged. The assembled
    conversation is validated again, and the job fails if it does not parse back into the source turns.

    Rows are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as empty,
    duplicate rows are separate turns, null ids form one conversation, and empty input returns no rows. Each
    conversation is collected into a single value, so it must fit in a task's memory.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turns = _render_turns(turns, template)
    # Avoid shuffling two copies of the text when escaping left it unchanged.
    compact = turns.select(
        "conv_id",
        "turn",
        "role",
        "header",
        "body",
        nullif("text", "body").alias("source"),
    )
    text = coalesce("source", "body")
    rendered = template.turn(col("header"), col("body"))

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", text
    )
    start = F.sum(octet_length(rendered)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = compact.withColumn("start", coalesce(start, lit(0)))
    span = struct(
        (col("start") + octet_length("header")).alias("start"),
        octet_length("body").alias("length"),
    )
    turn_struct = struct(
        "start", rendered.alias("rendered"), xxhash64("role", text).alias("source")
    )
    aggregated = with_offsets.groupBy("conv_id").agg(
        sort_array(collect_list(turn_struct)).alias("turns"),
        sort_array(collect_list(when(col("role") == loss_role, span))).alias(
            "loss_spans"
        ),
    )
    joined = select_with_barrier(
        aggregated, *aggregated.columns, joined=array_join("turns.rendered", "")
    )
    parsed_hashes = transform(
        template.parse(col("joined")), lambda turn: xxhash64(turn["role"], turn["text"])
    )
    parse_error = raise_error("a conversation does not parse back into its turns")
    formatted = when(parsed_hashes == col("turns.source"), col("joined")).otherwise(
        parse_error
    )
    return select_with_barrier(joined, "conv_id", "loss_spans", formatted=formatted)


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated."""

    def concat_spans(data: Column) -> Column:
        def decode_span(span: Column) -> Column:
            return template.unescape(
                substring(data, (span["start"] + 1).cast("int"), span["length"]).cast(
                    "string"
                )
            )

        return array_join(transform(loss_spans, decode_span), "")

    # Bind the bytes to a lambda argument so the cast runs once per row instead of once per span.
    return transform(array(formatted.cast("binary")), concat_spans)[0]
