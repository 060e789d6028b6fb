"""Render chat turns as text, escaping content to prevent control token injection, and parse the text back."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.llm.lists import evaluate_once, prefix_scan

ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """A chat template that renders `begin`, then `turn_start`, role, `text_start`, text and `turn_end` for each turn.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each control
    token. Control tokens are the four delimiters plus `reserved` tokens from other templates the model may recognize.
    """

    begin: str = "<s>"
    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(token) < 2 or ESCAPE in token or first_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "Control strings must hold no backslash, and start with a character that none has later"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.turn_start,
            self.text_start,
            self.turn_end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        escaped = F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE))
        for token in self.controls:
            escaped = F.replace(
                escaped, F.lit(token), F.lit(token[0] + ESCAPE + token[1:])
            )
        return escaped

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def pieces(self, turns: Column) -> Column:
        """Return one segment per turn, with its `role`, rendered header (`head`) and escaped `text`."""

        def build_segment(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.turn_start),
                self.escape(turn["role"]),
                F.lit(self.text_start),
            )
            return F.struct(
                turn["role"].alias("role"),
                header.alias("head"),
                self.escape(turn["text"]).alias("text"),
            )

        return F.transform(turns, build_segment)

    def render(self, segments: Column) -> Column:
        """Concatenate the segments returned by `pieces` into the formatted chat."""
        turns = F.transform(
            segments,
            lambda segment: F.concat(
                segment["head"], segment["text"], F.lit(self.turn_end)
            ),
        )
        return F.concat(F.lit(self.begin), F.array_join(turns, ""))

    def loss_spans(self, segments: Column, role: str) -> Column:
        """Return the zero-based UTF-8 byte offsets [`start`, `end`) of each `role` text in the formatted chat."""
        begin_bytes = len(self.begin.encode())
        end_bytes = len(self.turn_end.encode())

        def byte_length(segment: Column) -> Column:
            return (
                F.octet_length(segment["head"])
                + F.octet_length(segment["text"])
                + end_bytes
            )

        def build_span(segment: Column, cumulative_length: Column) -> Column:
            end = (begin_bytes + cumulative_length - end_bytes).cast("int")
            start = end - F.octet_length(segment["text"])
            return F.when(
                segment["role"] == role,
                F.struct(start.alias("start"), end.alias("end")),
            )

        cumulative_lengths = prefix_scan(
            F.transform(segments, byte_length), lambda acc, x: acc + x
        )
        return F.array_compact(F.zip_with(segments, cumulative_lengths, build_span))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted chat back into its original turns. The round trip is lossless."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substring_index(
                F.substring_index(rendered, self.text_start, 1), self.turn_start, -1
            )
            text = F.substring_index(rendered, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        rendered_turns = F.split(formatted, re.escape(self.turn_end))
        return F.transform(
            F.filter(
                rendered_turns, lambda rendered: rendered.contains(self.text_start)
            ),
            parse_turn,
        )

    def texts_under(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span from a formatted chat."""

        def slice_spans(data: Column) -> Column:
            return F.transform(
                spans,
                lambda span: F.substr(
                    data, span["start"] + 1, span["end"] - span["start"]
                ),
            )

        byte_slices = evaluate_once(formatted.cast("binary"), slice_spans)
        return F.transform(
            byte_slices, lambda byte_slice: self.unescape(byte_slice.cast("string"))
        )
