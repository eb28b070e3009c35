"""Vectorized pre-tokenization: split batches of texts into the words a byte-level tokenizer encodes separately."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from ledgerloom.llm.characters import to_code_points, build_char_class_mask

OTHER, LETTER, NUMBER, SPACE = np.arange(4, dtype=np.uint8)
# Suffixes that form a word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class WordSplitter:
    """Finds the matches of ``vocabulary.SPLIT_PATTERN`` with array operations, avoiding per-word allocations."""

    def __init__(self):
        class_masks = [
            build_char_class_mask(pattern) for pattern in (r"\p{L}", r"\p{N}", r"\s")
        ]
        self._kinds = np.select(class_masks, [LETTER, NUMBER, SPACE], OTHER)

    def split(self, texts: Sequence[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return all words as a flat UTF-8 array, and the ``len(texts) + 1`` offsets delimiting each text's words."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_starts = np.flatnonzero(self._starts(to_code_points(joined), text_offsets))
        data = joined.encode() + b"\0"
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [
            None,
            pa.py_buffer(byte_offsets[word_starts].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(word_starts) - 1, buffers
        ), np.searchsorted(word_starts, text_offsets)

    def _starts(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the code points that start a word, with an extra entry marking the end of the input."""
        char_classes = self._kinds[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True

        # Words are runs of one character class. If more text follows a whitespace run, its last character is split
        # off: a space joins the next word, and any other whitespace character becomes a word of its own.
        is_last_space = (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_text_boundary[1:-1]
        )
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= (char_classes[:-1] != char_classes[1:]) & (
            code_points[:-1] != ord(" ")
        )
        is_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start
