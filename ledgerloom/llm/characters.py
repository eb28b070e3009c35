"""Code point arrays and lookup tables that classify characters much faster than regex matching."""

import sys

import numpy as np
import regex


def to_code_points(text: str) -> np.ndarray:
    """Convert text to a uint32 array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def build_char_class_mask(character_class: str) -> np.ndarray:
    """Build a boolean mask, indexed by code point, of the characters that match a regex character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask
