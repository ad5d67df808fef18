"""Normalise text with a SentencePiece precompiled character map, tracking source offsets.

A compiled map contains the byte length of a double-array trie, the trie as 32-bit units, and the
null-terminated replacement strings. Each unit stores its label in bits 0 to 7 and 31, an
end-of-rule flag in bit 8, and its child offset in bits 10 and up, scaled according to bit 9.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

_LABEL = 0x800000FF
_ENDS_RULE = 0x100
_SCALED = 0x200
_VALUE = 0x7FFFFFFF


class CharacterMap:
    """Applies replacements by greedy longest-prefix match, leaving `protected` strings unchanged."""

    def __init__(self, compiled: bytes, protected: Sequence[bytes] = ()):
        trie_size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._offsets = (self._units >> 10) << ((self._units & _SCALED) >> 6)
        self._replacements = compiled[4 + trie_size :]
        protected_pattern = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = (
            re.compile(b"(?=(%b))" % protected_pattern) if protected else None
        )

    def apply(self, source: bytes) -> tuple[str, np.ndarray, int]:
        """Return the normalised text, each character's source offset and the first dropped offset.

        Offsets are in bytes. The last value is `len(source)` if nothing was dropped.
        """
        data = np.frombuffer(source, np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        if not len(self._units):
            return source.decode(), starts, len(source)
        matches = self._longest_matches(data, starts)
        for match in self._protected.finditer(source) if self._protected else ():
            matches[match.start()] = match.end(1), match[1]

        parts = []
        source_offsets = []
        cursor = 0
        first_dropped = len(source)
        for start, (end, replacement) in sorted(matches.items()):
            if start >= cursor:
                parts += source[cursor:start], replacement
                source_offsets += np.arange(cursor, start), np.full(
                    len(replacement), start
                )
                cursor = end
                first_dropped = (
                    first_dropped if replacement else min(first_dropped, start)
                )
        normalised = b"".join([*parts, source[cursor:]])
        source_offsets = np.concatenate(
            [*source_offsets, np.arange(cursor, len(source))]
        )
        return (
            normalised.decode(),
            source_offsets[(np.frombuffer(normalised, np.uint8) & 0xC0) != 0x80],
            first_dropped,
        )

    def _longest_matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each start to its longest match's (end, replacement) in a vectorised trie traversal."""
        matches, depth = {}, 0
        nodes = np.full(len(starts), self._offsets[0])
        while len(starts):
            labels = data[starts + depth]
            nodes ^= labels
            has_transition = (self._units[nodes] & _LABEL) == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = (self._units[nodes] & _ENDS_RULE) != 0
            nodes ^= self._offsets[nodes]
            replacement_offsets = self._units[nodes[is_terminal]] & _VALUE
            for start, offset in zip(
                starts[is_terminal].tolist(), replacement_offsets.tolist()
            ):
                replacement = self._replacements[
                    offset : self._replacements.index(0, offset)
                ]
                matches[start] = start + depth, replacement
            has_more = starts + depth < len(data)
            starts, nodes = starts[has_more], nodes[has_more]
        return matches
