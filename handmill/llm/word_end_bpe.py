"""Fast path for encoding plain words with a lowercasing BPE that uses an end-of-word suffix.

The `tokenizers` library spends most of its time tracking offsets through its normalisers. The same
merges run several times faster in `tiktoken`, with a space substituted for the suffix.
"""

import numpy as np
import pyarrow as pa
import regex
import tiktoken

# Latin and Cyrillic letters, digits, punctuation and Chinese characters: these are unchanged by
# normalisation and lowercase independently of context. `<` is excluded because it could start a
# special token.
PLAIN_WORD = (
    r"^[!-;=-~\x{A1}-\x{24F}\x{400}-\x{482}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}]*$"
)

_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
_PIECE_OR_BREAK = regex.compile(f"{_PIECE}|\n")


class WordEndBpe:
    """Encodes words matching `PLAIN_WORD` identically to the tokenizer with this JSON `config`."""

    def __init__(self, config: dict):
        # Byte-level vocabularies map printable bytes to themselves and others to code points 256+.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        suffix = config["model"]["end_of_word_suffix"]
        ranks = {
            token.replace(suffix, " ").translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
        }
        self._merges = tiktoken.Encoding(
            "word ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
        )
        self._break_id = ranks[b"\n "]

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether this encoder supports the tokenizer config."""
        steps = [
            *(config["normalizer"] or {}).get("normalizers", []),
            *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        return (
            [step["type"] for step in steps] == _STEPS
            and steps[_STEPS.index("Split")]["pattern"] == {"Regex": _PIECE}
            and bool(config["model"].get("end_of_word_suffix"))
            and all("<" in token["content"] for token in config["added_tokens"])
        )

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word."""
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        pretokenized = " ".join([*_PIECE_OR_BREAK.findall(lines), ""])
        ids = self._merges.encode_to_numpy(pretokenized, disallowed_special=()).view(
            np.int32
        )
        separator_indices = np.flatnonzero(ids == self._break_id)
        offsets = np.concatenate(
            [[0], separator_indices - np.arange(len(separator_indices))]
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_indices))
