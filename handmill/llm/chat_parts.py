"""The schema for a chat turn's content parts, and visitors that generate SQL for each part type."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

# `type` is text, image, audio or document. Fields that a type doesn't use are null.
PART_TYPE = """struct<
    type: string, text: string, uri: string,
    width: int, height: int, seconds: double, pages: int>"""


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's `text` in a single text part."""
    part = f"cast(struct('text', text, NULL, NULL, NULL, NULL, NULL) AS {PART_TYPE})"
    return turns.withColumn("parts", array(expr(part)))


class PartVisitor(ABC):
    """Builds a SQL expression for a content part, with one method per part type."""

    def visit(self, part: str) -> str:
        """Dispatch on the part's type. Null or unknown types are treated as text."""
        return f"""CASE {part}.type
            WHEN 'image' THEN {self.image(part)}
            WHEN 'audio' THEN {self.audio(part)}
            WHEN 'document' THEN {self.document(part)}
            ELSE {self.text(part)} END"""

    @abstractmethod
    def text(self, part: str) -> str:
        """Build SQL for a text part, which has a `text` field."""

    @abstractmethod
    def image(self, part: str) -> str:
        """Build SQL for an image part, which has `uri`, `width` and `height` fields."""

    @abstractmethod
    def audio(self, part: str) -> str:
        """Build SQL for an audio part, which has `uri` and `seconds` fields."""

    @abstractmethod
    def document(self, part: str) -> str:
        """Build SQL for a document part, which has `uri` and `pages` fields."""


@dataclass(frozen=True)
class ExpandedTokens(PartVisitor):
    """Counts the tokens that an attachment's placeholder expands to; null for text parts.

    An attachment with a missing or non-positive size counts as one token.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: str) -> str:
        return "NULL"

    def image(self, part: str) -> str:
        patch_cols, patch_rows = (
            f"ceil(greatest({part}.{dimension}, 0) / {self.patch_pixels})"
            for dimension in ("width", "height")
        )
        return (
            f"greatest(least({patch_cols} * {patch_rows}, {self.max_image_tokens}), 1)"
        )

    def audio(self, part: str) -> str:
        return f"greatest(ceil({part}.seconds * {self.audio_tokens_per_second}), 1)"

    def document(self, part: str) -> str:
        return f"greatest(bigint({part}.pages) * {self.tokens_per_page}, 1)"
