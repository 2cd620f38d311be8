"""Texts as independent zstandard frames that can be sought by units.

A unit is a run of ASCII letters or any other single character.  Each frame knows how
many units and characters stand before it, so a place in a long text is found by
decompressing one frame.  The frames in order are an ordinary zstandard stream.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import zstandard

#: Bytes of text in a frame.
FRAME = 1 << 16
LEVEL = 1
_BYTES = np.arange(256)
LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
#: Bytes that begin a character: all but UTF-8's continuation bytes.
FIRST = (_BYTES & 0xC0) != 0x80


def unit_starts(part: np.ndarray, after_letter: bool) -> np.ndarray:
    """Which bytes begin a unit; ``after_letter`` tells whether a letter comes before the part."""
    letters = LETTER[part]
    before = np.empty_like(letters)
    before[:1], before[1:] = after_letter, letters[:-1]
    return FIRST[part] & ~(letters & before)


@dataclass
class FramedText:
    """A text's frames, with the units and characters before each of them and, last, in all."""

    frames: list[bytes] = field(default_factory=list)
    units: list[int] = field(default_factory=lambda: [0])
    chars: list[int] = field(default_factory=lambda: [0])
    #: Whether the byte before each frame is a letter.
    after_letter: list[bool] = field(default_factory=list)

    @classmethod
    def of(cls, text: bytes, frame: int = FRAME) -> FramedText:
        framed, pack = cls(), zstandard.ZstdCompressor(level=LEVEL).compress
        letter = False
        for start in range(0, len(text), frame):
            data = text[start : start + frame]
            part = np.frombuffer(data, np.uint8)
            framed.frames.append(pack(data))
            framed.after_letter.append(letter)
            framed.units.append(framed.units[-1] + int(np.count_nonzero(unit_starts(part, letter))))
            framed.chars.append(framed.chars[-1] + int(np.count_nonzero(FIRST[part])))
            letter = bool(LETTER[part[-1]])
        return framed

    def seek(self, unit: int) -> tuple[int, int, int]:
        """Where unit ``unit`` (from 0) begins: its frame, the byte in it, and the characters before it.

        The place after the last unit is the text's end.
        """
        number = bisect_right(self.units, unit) - 1
        if number >= len(self.frames):
            return len(self.frames), 0, self.chars[-1]
        part = np.frombuffer(zstandard.decompress(self.frames[number]), np.uint8)
        starts = np.flatnonzero(unit_starts(part, self.after_letter[number]))
        byte = int(starts[unit - self.units[number]])
        return number, byte, self.chars[number] + int(np.count_nonzero(FIRST[part[:byte]]))

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> Iterator[bytes]:
        """Frames of the text between two places (frame, byte); only cut frames are packed anew."""
        (first, skip), (last, stop) = start, end
        for number in range(first, min(last + 1, len(self.frames))):
            left, right = skip if number == first else 0, stop if number == last else None
            if left == 0 and right is None:
                yield self.frames[number]
            elif data := zstandard.decompress(self.frames[number])[left:right]:
                yield zstandard.compress(data, LEVEL)
