"""The vocabulary of a byte-level BPE tokenizer, read from a rank file."""

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern of the 50k byte-level vocabularies. Each matched word is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Rescanning a word for its best pair after every merge takes quadratic time. Above this many bytes,
# encoders use a heap to apply the same merges.
LONG_WORD_THRESHOLD = 512


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from byte strings to their rank, which is also their token id."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Defaults to the 50k vocabulary in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(piece): int(rank) for piece, rank in entries})

    def pieces(self) -> list[bytes | None]:
        """Return each token's bytes indexed by token id, with None for unused ids."""
        by_id = {rank: piece for piece, rank in self.ranks.items()}
        return [by_id.get(token_id) for token_id in range(max(by_id) + 1)]

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield the merge rules as ``(left_id, right_id, merged_id)`` tuples.

        A token's bytes merge in the same order regardless of context, so each token is only ever formed from one pair.
        """
        for piece, rank in self.ranks.items():
            if len(parts := self.merge_bytes(piece, min_parts=2)) == 2:
                yield *parts, rank

    def merge_bytes(self, word: bytes, min_parts: int = 1) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return the token ids. O(n log n)."""
        end_by_start = {start: start + 1 for start in range(len(word))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int | None, end: int | None) -> None:
            if start is not None and end is not None and word[start:end] in self.ranks:
                heapq.heappush(heap, (self.ranks[word[start:end]], start, end))

        for start in range(len(word) - 1):
            push_candidate(start, start + 2)
        while heap and len(end_by_start) > min_parts:
            _, start, end = heapq.heappop(heap)
            middle = end_by_start.get(start)
            if end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), end)
                push_candidate(start, end_by_start.get(end))
        return [self.ranks[word[start:end]] for start, end in end_by_start.items()]
