"""Chat template markers, with escaping to prevent control token injection."""

import re
from dataclasses import dataclass

from handmill.functions.columns import literal
from handmill.llm.chat_parts import PartVisitor

_ESCAPE_CHAR = "\N{SYMBOL FOR ESCAPE}"
# Escape sequences: the first decodes to the escape character, the second to an empty string.
_ESCAPED_ESCAPE = f"{_ESCAPE_CHAR}="
_ESCAPE_BREAK = f"{_ESCAPE_CHAR}-"


@dataclass(frozen=True)
class ChatTemplate(PartVisitor):
    """Defines the turn format: `turn_start`, role, `content_start`, parts and `turn_end`.

    As a visitor, it renders text parts as escaped text and attachments as placeholders.
    """

    turn_start: str = "<|turn|>"
    content_start: str = "<|content|>"
    turn_end: str = "</s>"
    image_placeholder: str = "<|image|>"
    audio_placeholder: str = "<|audio|>"
    document_placeholder: str = "<|document|>"
    # Additional strings that a tokenizer may interpret as control tokens.
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        # Prevent a text suffix and the following marker from combining into another control string.
        forbidden_chars = {
            _ESCAPE_CHAR,
            "\n",
            *(token[:1] for token in self.control_strings),
        }
        for token in self.control_strings:
            if (
                len(token) < 2
                or token[0] not in "<[{"
                or forbidden_chars & set(token[1:])
            ):
                raise ValueError(
                    f"{token!r} must be one line with a bracket only at its start"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All markers, placeholders and reserved strings that must be escaped in input text."""
        markers = (self.turn_start, self.content_start, self.turn_end)
        placeholders = (
            self.image_placeholder,
            self.audio_placeholder,
            self.document_placeholder,
        )
        return (*markers, *placeholders, *self.reserved)

    def escape(self, text: str) -> str:
        """Build SQL that inserts an escape sequence after each control string's first character.

        Null text becomes an empty string.
        """
        prefix_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.control_strings
        )
        escaped = f"replace(nvl({text}, ''), '{_ESCAPE_CHAR}', '{_ESCAPED_ESCAPE}')"
        return (
            f"regexp_replace({escaped}, {literal(prefix_pattern)}, '$0{_ESCAPE_BREAK}')"
        )

    def unescape(self, text: str) -> str:
        """Build SQL that reverses `escape`. Also works on concatenated escaped texts."""
        return f"replace(replace({text}, '{_ESCAPE_BREAK}', ''), '{_ESCAPED_ESCAPE}', '{_ESCAPE_CHAR}')"

    def text(self, part: str) -> str:
        return self.escape(f"{part}.text")

    def image(self, part: str) -> str:
        return literal(self.image_placeholder)

    def audio(self, part: str) -> str:
        return literal(self.audio_placeholder)

    def document(self, part: str) -> str:
        return literal(self.document_placeholder)
