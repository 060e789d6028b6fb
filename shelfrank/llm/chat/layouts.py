"""Detect the layout of a JSON record from a hash of its field paths, and normalize it to canonical turns.

Paths use dot notation and traverse arrays, as in `messages.role`. Layouts are declarative: each one lists the paths
of its turns. To support a new format, declare another `Layout`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
# Role names used by public chat datasets, mapped to their canonical roles.
ROLE_ALIASES = (
    ("bot", "assistant"),
    ("gpt", "assistant"),
    ("human", "user"),
    ("model", "assistant"),
)


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _with_parent_paths(paths: Iterable[str]) -> set[str]:
    return {
        path.rsplit(".", levels_up)[0]
        for path in paths
        for levels_up in range(path.count(".") + 1)
    }


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role. Text is read from `path`; any text at `appendix` follows after a blank line.

    An `optional` turn may be missing from a record, and is dropped if empty.
    """

    role: str
    path: str
    appendix: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def all_paths(self) -> list[str]:
        return [self.path, self.appendix] if self.appendix else [self.path]

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *[
                F.nullif(_get_variant_field(record, path), F.lit(""))
                for path in self.all_paths()
            ],
        )
        turns = F.array(_make_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """An array of turns at `path`. `role` and `text` name the element fields, and `aliases` maps role names."""

    path: str
    role: str
    text: str
    aliases: Sequence[tuple[str, str]] = ()

    def required_paths(self) -> list[str]:
        return [self.path]

    def all_paths(self) -> list[str]:
        return [self.path, f"{self.path}.{self.role}", f"{self.path}.{self.text}"]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            alias_cases = [
                F.when(role == alias, canonical_role)
                for alias, canonical_role in self.aliases
            ]
            return _make_turn(
                F.coalesce(*alias_cases, role), _get_variant_field(message, self.text)
            )

        return F.transform(
            _get_variant_field(record, self.path, "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A named conversation format, defined by the ordered `parts` that supply its turns."""

    name: str
    parts: Sequence[Turn | Messages]

    def paths(self) -> set[str]:
        return _with_parent_paths(
            chain.from_iterable(part.all_paths() for part in self.parts)
        )

    def shapes(self) -> Iterator[tuple[str, ...]]:
        """Yield each combination of field paths that this layout accepts, as a sorted tuple."""
        required = _with_parent_paths(
            chain.from_iterable(part.required_paths() for part in self.parts)
        )
        optional = self.paths() - required
        for size in range(len(optional) + 1):
            yield from (
                tuple(sorted({*required, *subset}))
                for subset in combinations(optional, size)
            )


_SYSTEM_TURN = Turn("system", "system", optional=True)
LAYOUTS = (
    Layout("messages", [_SYSTEM_TURN, Messages("messages", "role", "content")]),
    Layout(
        "conversations",
        [_SYSTEM_TURN, Messages("conversations", "from", "value", ROLE_ALIASES)],
    ),
    Layout("dialog", [Messages("dialog.turns", "author.role", "text", ROLE_ALIASES)]),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", appendix="input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_context",
        [
            Turn("user", "instruction", appendix="context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "prompt_completion",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "prompt_response",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question_answer",
        [Turn("user", "question", appendix="context"), Turn("assistant", "answer")],
    ),
)


def fingerprint(record: Column, layouts: Sequence[Layout]) -> Column:
    """Return a hash of the sorted field paths of a variant record.

    Fields that no layout declares, such as IDs, are ignored unless their object has no known fields.
    """
    return F.xxhash64(
        F.sort_array(
            F.array_distinct(_find_known_paths(record, "", _all_paths(layouts)))
        )
    )


def detect_layout(fingerprints: Column, layouts: Sequence[Layout]) -> Column:
    """Return the name of the layout matching each fingerprint, or null if none matches."""
    layout_by_paths = {}
    for layout in layouts:
        for paths in layout.shapes():
            if layout_by_paths.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"Layouts {layout_by_paths[paths]} and {layout.name} both match the fields {paths}"
                )
    hashes = [
        F.xxhash64(F.split(F.lit("\n".join(paths)), "\n")) for paths in layout_by_paths
    ]
    return F.map_from_arrays(F.array(*hashes), F.lit(list(layout_by_paths.values())))[
        fingerprints
    ]


def normalize_turns(
    record: Column, layout_name: Column, layouts: Sequence[Layout]
) -> Column:
    """Convert a variant to `TURNS_SCHEMA` using the named layout. Missing or null fields become empty strings."""
    turns_by_layout = {
        layout.name: F.concat(*[part.turns(record) for part in layout.parts])
        for layout in layouts
    }
    return F.coalesce(
        *[F.when(layout_name == name, turns) for name, turns in turns_by_layout.items()]
    ).cast(TURNS_SCHEMA)


def _all_paths(layouts: Sequence[Layout]) -> set[str]:
    return set().union(*(layout.paths() for layout in layouts))


def _find_known_paths(value: Column, prefix: str, known_paths: set[str]) -> Column:
    """Return the `known_paths` found under `prefix` in an object or array of objects. May contain duplicates."""
    child_fields = sorted(
        {
            path.removeprefix(prefix).split(".")[0]
            for path in known_paths
            if path.startswith(prefix)
        }
    )
    nested_fields = [
        child
        for child in child_fields
        if any(path.startswith(f"{prefix}{child}.") for path in known_paths)
    ]

    def extract_paths(fields: Column) -> Column:
        names = F.array_intersect(F.map_keys(fields), F.lit(child_fields))
        names = F.when(F.size(names) > 0, names).otherwise(F.map_keys(fields))
        direct_paths = F.transform(names, lambda name: F.concat(F.lit(prefix), name))
        return F.concat(
            direct_paths,
            *[
                _find_known_paths(fields[child], f"{prefix}{child}.", known_paths)
                for child in nested_fields
            ],
        )

    objects = F.array(F.try_variant_get(value, "$", "map<string, variant>"))
    if prefix:
        objects = F.coalesce(
            F.try_variant_get(value, "$", "array<map<string, variant>>"), objects
        )
    return F.flatten(
        F.transform(F.filter(objects, lambda fields: fields.isNotNull()), extract_paths)
    )
