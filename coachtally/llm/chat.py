"""Rendering conversations as training text that provably parses back, in SQL functions only.

    conversation = BEGIN turn*
    turn         = ROLE_OPEN content ROLE_CLOSE content TURN_END

Content holds no control string, and the parser replaces character references such as `&#91;` in
it. Each turn is rendered as it is, reparsed and compared with its source. While they differ, more
is escaped: first control strings, then ampersands, after which nothing can conflict. So ordinary
text stays untouched, and no text can forge a turn.
"""

import re
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachtally.llm.expressions import byte_range, evaluate_once, valid_text
from coachtally.operators.joins import lookup_join
from coachtally.sources.storage import materialize

AS_IS, CONTROL_STRINGS, AMPERSANDS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The four control strings of the grammar, with its renderer and its parser."""

    begin: str = "<s>"
    role_open: str = "[INST]"
    role_close: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self):
        marks = astuple(self)
        if (
            any(one.startswith(other) for one, other in permutations(marks, 2))
            or any(opener in mark[1:] for mark in marks for opener in self._openers())
            or any("&" in mark or mark[0] in "#;0123456789" for mark in marks)
        ):
            raise ValueError(
                "control strings must not overlap each other or a character reference"
            )

    def escape(self, content: Column, level: int) -> Column:
        if level >= AMPERSANDS:
            content = F.replace(content, F.lit("&"), F.lit(_character_reference("&")))
        for mark in astuple(self) if level >= CONTROL_STRINGS else ():
            content = F.replace(
                content, F.lit(mark), F.lit(_character_reference(mark[0]) + mark[1:])
            )
        return content

    def unescape(self, content: Column) -> Column:
        for character in (*self._openers(), "&"):
            content = F.replace(
                content, F.lit(_character_reference(character)), F.lit(character)
            )
        return content

    def turn(self, role: Column, text: Column) -> Column:
        """One turn, from content that is already escaped."""
        return F.concat(
            F.lit(self.role_open),
            role,
            F.lit(self.role_close),
            text,
            F.lit(self.turn_end),
        )

    def parse(self, formatted: Column) -> Column:
        """The `(role, text)` turns of a rendered conversation; null if it breaks the grammar."""
        pattern = "|".join(map(re.escape, astuple(self)))

        def turns(tokens: Column) -> Column:
            contents = tokens.contents
            count = F.floor(F.size(tokens.marks) / 3).cast("int")
            skeleton = F.concat(
                F.lit(self.begin), F.repeat(self.turn(F.lit(""), F.lit("")), count)
            )
            stray = F.filter(
                contents, lambda text, i: ((i == 0) | (i % 3 == 1)) & (text != "")
            )
            read = F.transform(
                F.array_repeat(F.lit(0), count),
                lambda _, i: _turn_struct(
                    *(self.unescape(contents[3 * i + field]) for field in (2, 3))
                ),
            )
            return F.when(
                (F.concat_ws("", tokens.marks) == skeleton) & (F.size(stray) == 0), read
            )

        marks = F.regexp_extract_all(formatted, F.lit(pattern), 0).alias("marks")
        return evaluate_once(
            F.struct(marks, F.split(formatted, pattern).alias("contents")), turns
        )

    def escaped_until_identical(self, role: Column, text: Column) -> Column:
        """`(role, text, level)` at the lowest level of escaping at which the turn parses back."""

        def attempt(level: int) -> Column:
            safe_role = self.escape(role, level)
            safe_text = self.escape(text, level)
            recovered = self.parse(
                F.concat(F.lit(self.begin), self.turn(safe_role, safe_text))
            )
            escaped = _turn_struct(safe_role, safe_text).withField(
                "level", F.lit(level)
            )
            return F.when(recovered == F.array(_turn_struct(role, text)), escaped)

        attempts = map(attempt, (AS_IS, CONTROL_STRINGS, AMPERSANDS))
        return F.coalesce(
            *attempts, F.raise_error("a turn does not survive the round trip")
        )

    def _openers(self) -> list[str]:
        return sorted({mark[0] for mark in astuple(self)})


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Render `(conv_id, turn, role, text)` rows; other columns are ignored.

    Returns `(conv_id, part, formatted, loss_spans, escaped_turns, is_whole)`. The loss mask lists
    the texts of `trained_role` as UTF-8 byte offsets `(start, end)` from 0. A conversation is cut
    into parts of `turns_per_part` turn numbers, so that an endless one is never gathered in one
    task; `is_whole` says that it has no other part.

    A null role or text is empty. Rows go by turn, null last, then by role and text, and repeated
    rows are all kept. Rows without a turn form the null part; those without a conversation, the
    null conversation.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    is_whole = (F.count("*") == 1).alias("is_whole")
    parts = turns.select(F.struct("conv_id").alias("key"), part).distinct()
    divided = parts.groupBy("key").agg(is_whole).filter(~F.col("is_whole"))
    divided = materialize(divided, "divided-conversations")

    escaped = template.escaped_until_identical(F.col("role"), F.col("text"))
    rows = turns.select(
        "conv_id",
        "turn",
        valid_text("role").alias("role"),
        valid_text("text").alias("text"),
    ).select(
        "conv_id",
        "turn",
        part,
        (F.col("role") == trained_role).alias("trained"),
        F.inline(F.array(escaped)),
    )
    role, text = F.col("role"), F.col("text")
    rendered = template.turn(role, text)
    so_far = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", template.unescape(role), template.unescape(text))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    frame = len(template.begin.encode()) - len(template.turn_end.encode())
    end = F.sum(F.octet_length(rendered)).over(so_far) + frame
    start = (F.col("end") - F.octet_length(text)).alias("start")
    piece = F.struct(start, "end", "trained", "level", rendered.alias("rendered"))
    formatted = (
        rows.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "conv_id",
            "part",
            F.concat_ws("", F.lit(template.begin), "pieces.rendered").alias(
                "formatted"
            ),
            F.transform(
                F.filter("pieces", lambda p: p.trained),
                lambda p: F.struct(p.start.alias("start"), p.end.alias("end")),
            ).alias("loss_spans"),
            F.size(F.filter("pieces", lambda p: p.level > AS_IS)).alias(
                "escaped_turns"
            ),
            F.struct("conv_id").alias("key"),
        )
    )
    marked = lookup_join(formatted, divided, "key", "left", row_id="part", probe=parts)
    return marked.drop("key").fillna({"is_whole": True})


def masked_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate
) -> Column:
    """All text under a loss mask, unescaped and joined with nothing between."""

    def pieces(data: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: template.unescape(
                byte_range(data, span.start, span.end).cast("string")
            ),
        )

    return F.concat_ws("", evaluate_once(formatted.cast("binary"), pieces))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _character_reference(character: str) -> str:
    return f"&#{ord(character)};"
