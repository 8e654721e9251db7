"""Splitting a batch of texts into words inside a task."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    unpack_at_each_byte,
    concat_ranges,
)
from touchline.operators.tasks import SPLITMIX_GAMMA, mix64

SPACE = ord(" ")
ASCII_NON_ALNUM_CHARS = "".join(
    chr(code) for code in range(128) if not chr(code).isalnum()
)
UNICODE_NON_ALNUM_PATTERN = r"[^\pL\pM\pN\x00-\x7F]"
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts.

    ``data`` holds their UTF-8 bytes, with one space after each word. Word ``i`` and its space are
    ``data[starts[i]:starts[i + 1]]``, and text ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Everything that stands between ASCII white space, with A to Z in lower case."""
        return cls._split(texts, string.whitespace)

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Runs of letters and digits of any script, without regard to case. Pass the texts through `valid_text`."""
        lower = pc.replace_substring(
            pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
        )
        return cls._split(
            pc.replace_substring_regex(lower, UNICODE_NON_ALNUM_PATTERN, " "),
            ASCII_NON_ALNUM_CHARS,
        )

    @classmethod
    def _split(cls, texts: pa.Array, separators: str) -> Self:
        table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        data, text_bounds = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        data = np.frombuffer(data.tobytes().translate(table), np.uint8)
        kept = data != SPACE
        ends = np.flatnonzero(kept[:-1] > kept[1:]) + 1
        kept[ends] = True
        data = data[kept]
        return cls(
            data,
            np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]),
            np.searchsorted(ends, text_bounds),
        )

    def spellings(self) -> pa.Array:
        """Each word, with its space, as a binary value."""
        return to_binary_array(self.data, self.starts)

    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each word."""
        pieces = (np.diff(self.starts) + 6) >> 3
        depth = concat_ranges(0, pieces) << 3
        places = np.repeat(self.starts[:-1], pieces) + depth
        remaining = np.repeat(self.starts[1:] - 1, pieces) - places
        eights = (
            unpack_at_each_byte(self.data, "<u8")[places]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix64(eights + (depth + 1).view(np.uint64) * SPLITMIX_GAMMA),
            lengths_to_offsets(pieces)[:-1],
        )

    def stems(self, length: int) -> np.ndarray:
        """An unsigned 64-bit hash of the first ``length`` bytes, up to eight, of each longer word; else 0."""
        beginnings = (
            unpack_at_each_byte(self.data, "<u8")[self.starts[:-1]]
            & LOW_BYTE_MASKS[length]
        )
        return mix64(beginnings * (np.diff(self.starts) > length + 1))
