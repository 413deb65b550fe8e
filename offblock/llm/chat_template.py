"""Chat template for formatting conversation turns as delimited text and parsing them back."""

import re
from dataclasses import dataclass
from functools import cached_property

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    r"""Defines the turn format: ``role_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped so they cannot be mistaken for delimiters: ``escape`` characters are
    doubled, and one is inserted after each delimiter's first character (``</s>`` becomes ``<\/s>``).
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    escape: str = "\\"

    def __post_init__(self):
        first_chars = {delim[:1] for delim in self.marks}
        if len(self.escape) != 1 or any(
            len(d) < 2 or self.escape in d for d in self.marks
        ):
            raise ValueError(
                "The escape must be one character, and marks longer and without it."
            )
        if any(
            sum(other.startswith(delim) for other in self.marks) > 1
            for delim in self.marks
        ):
            raise ValueError("No mark may begin with another.")
        if any(first_chars.intersection(delim[1:]) for delim in self.marks):
            raise ValueError("A character that opens a mark must not occur within one.")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.role_start, self.role_end, self.turn_end

    def escaped(self, text: str) -> str:
        """Escape all delimiters and escape characters in ``text``."""
        text = text.replace(self.escape, 2 * self.escape)
        for delim in self.marks:
            text = text.replace(delim, delim[0] + self.escape + delim[1:])
        return text

    def unescaped(self, text: str) -> str:
        """Invert ``escaped``. Also works on a concatenation of escaped strings."""
        if self.escape not in text:
            return text
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into ``(role, text)`` turns."""
        fields = list(map(self.unescaped, self._any_mark.split(formatted)))
        return list(zip(fields[1::3], fields[2::3], strict=True))

    @cached_property
    def _any_mark(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.marks)))
