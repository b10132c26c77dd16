"""Writing canonical turns as one training text with a loss mask, and reading them back, with SQL functions alone."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    octet_length,
    replace,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from claimcohorts.llm.expressions import let, cumulative_sum, expand_struct


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as ``{turn_start}role{role_end}text{turn_end}``.

    Where a role or text holds one of ``controls``, its first character is written as an entity such as
    ``&#60;``, and so is every ``&``. No text can therefore forge a turn, and the original can be restored.
    """

    turn_start: str = "<s>[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(
            marker.startswith(self.controls)
            for marker in (self.turn_start, self.role_end, self.turn_end)
        ):
            raise ValueError("every marker must begin with a control string")
        if any(re.search(r"[&#;]|^\d|^$", control) for control in self.controls):
            raise ValueError(
                "control strings must not be mistakable for a part of an entity"
            )
        if any(
            control.startswith(control[cut:])
            for control in self.controls
            for cut in range(1, len(control))
        ):
            raise ValueError("a control string must not end as it begins")

    def escape(self, text: Column) -> Column:
        return reduce(
            lambda so_far, pair: replace(so_far, *pair), self._replacements(), text
        )

    def unescape(self, text: Column) -> Column:
        return reduce(
            lambda so_far, pair: replace(so_far, *pair[::-1]),
            self._replacements()[::-1],
            text,
        )

    def _replacements(self) -> list[tuple[Column, Column]]:
        return [
            (lit(plain), lit(f"&#{ord(plain[0])};{plain[1:]}"))
            for plain in ("&", *self.controls)
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add the ``formatted`` text of each row's ``turns``, its ``loss_spans`` and its ``loss_byte_spans``.

    There is one span per turn of a trained role, over just its text, in code points and in UTF-8 bytes.
    Null ``turns`` give null for all three, and no turns give an empty text. Null roles and texts count
    as empty. Texts of any length are formatted row by row, and no rows give no rows.
    """

    def write(turn: Column) -> Column:
        role, text = (
            template.escape(coalesce(turn[field], lit("")))
            for field in ("role", "text")
        )
        written = concat(
            lit(template.turn_start),
            role,
            lit(template.role_end),
            text,
            lit(template.turn_end),
        )
        trained = when(turn["role"].isin(*template.trained_roles), text)
        return struct(written.alias("written"), trained.alias("trained"))

    def loss_spans(turns: Column, length: Callable[[Column], Column]) -> Column:
        def span_of(turn: Column, turn_end: Column) -> Column:
            end = turn_end - length(lit(template.turn_end))
            return struct(
                (end - length(turn["trained"])).alias("start"), end.alias("end")
            )

        ends = cumulative_sum(
            transform(turns, lambda turn: length(turn["written"]).cast("bigint"))
        )
        return F.filter(
            zip_with(turns, ends, span_of), lambda span: span["start"].isNotNull()
        )

    def join(turns: Column) -> Column:
        return struct(
            array_join(turns["written"], "").alias("formatted"),
            loss_spans(turns, F.length).alias("loss_spans"),
            loss_spans(turns, octet_length).alias("loss_byte_spans"),
        )

    return expand_struct(chats, let(transform("turns", write), join))


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The turns that `format_chats` wrote."""

    def read(written: Column) -> Column:
        role, text = (
            split(written, _escape_regex(template.role_end), 2)[part]
            for part in range(2)
        )
        role = substr(role, lit(len(template.turn_start) + 1))
        return struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    return transform(
        array_remove(split(formatted, _escape_regex(template.turn_end)), ""), read
    )


def extract_loss_text(
    formatted: Column,
    loss_byte_spans: Column,
    template: ChatTemplate = DEFAULT_TEMPLATE,
) -> Column:
    """All text under the loss mask, in order and as it was before escaping.

    It is cut by bytes, since finding a code point means counting from the start again for every span.
    """

    def under_spans(data: Column) -> Column:
        def under(span: Column) -> Column:
            return template.unescape(
                substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
                    "string"
                )
            )

        return array_join(transform(loss_byte_spans, under), "")

    return let(formatted.cast("binary"), under_spans)


def _escape_regex(marker: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in marker)
