"""A chat template that escapes turn text to prevent injection of role markers."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

_ESCAPED = re.compile(r"&#(\d+);")


def _default_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing markers per role. Unlisted roles are written by name using `other`.

    In turn text, ampersands and the first character of any marker are escaped as `&#<code point>;`.
    A marker must not be a prefix of another or contain a character used in that escape syntax.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_default_markers)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_role: str = "assistant"

    def escape(self, text: str) -> str:
        return self._unsafe.sub(lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(lambda match: chr(int(match[1])), text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as (opening marker, escaped text, closing marker)."""
        if role in self.markers:
            opening, closing = self.markers[role]
        else:
            opening = self.other[0] + self.escape(role) + self.other[1]
            closing = self.other[2]
        return opening, self.escape(text), closing

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        role_by_marker = {opening: role for role, (opening, _) in self.markers.items()}
        parts = self._marker.split(formatted)
        turns = []
        for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
            if marker in role_by_marker:
                turns.append((role_by_marker[marker], self.unescape(after)))
            elif marker == self.other[1]:
                turns.append((self.unescape(before), self.unescape(after)))
        return turns

    @cached_property
    def _marker(self) -> re.Pattern:
        all_markers = [
            *(marker for pair in self.markers.values() for marker in pair),
            *self.other,
        ]
        return re.compile(f"({'|'.join(map(re.escape, all_markers))})")

    @cached_property
    def _unsafe(self) -> re.Pattern:
        return re.compile(f"&|(?={self._marker.pattern}).", re.DOTALL)
