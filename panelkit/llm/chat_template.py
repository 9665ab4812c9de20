"""Chat template that delimits conversation turns and escapes content to prevent marker injection."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    split_part,
    struct,
    substr,
    transform,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``role_start``, the role, ``role_end``, the text and ``turn_end``.

    The control strings are these markers plus the ``reserved`` markers of other templates. Roles
    and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string.
    """

    role_start: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            # Without this check, the end of a text plus the next marker could form a control string.
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(f"{control!r} cannot be told apart from escaped text.")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, none of which may appear unescaped inside a turn."""
        return (self.role_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        escaped = replace(text, lit("\\"), lit("\\\\"))
        for control in dict.fromkeys(self.controls):
            escaped = replace(
                escaped, lit(control), lit(f"{control[0]}\\{control[1:]}")
            )
        return escaped

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` and return the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def heading(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return concat(lit(self.role_start), self.escape(role), lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            header, text = (
                split_part(raw_turn, lit(self.role_end), lit(n)) for n in (1, 2)
            )
            role = substr(header, lit(len(self.role_start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        raw_turns = split(formatted, re.escape(self.turn_end))
        return transform(array_remove(raw_turns, ""), parse_turn)
