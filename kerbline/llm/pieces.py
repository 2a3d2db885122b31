"""Streaming pre-tokenization for byte-level BPE: split text into the pre-tokens within which merges apply.

A pre-token is a special token, an English contraction, a run of letters, digits or other symbols with at most one
leading space, or a run of whitespace. Further input can only change how the last few characters are split.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from typing import NamedTuple

from tokenizers.pre_tokenizers import ByteLevel

# Each character class is identified by a representative character.
_LETTER = "a"
_DIGIT = "0"
_SPACE = "\n"
_SIGN = "!"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# These code point ranges cover all letters, digits and whitespace. The ASCII space is probed separately.
_PROBED_CODE_POINT_RANGES = (
    (0, 0x20),
    (0x20, 0x21),
    (0x21, 0xD800),
    (0xE000, 0x10000),
    (0x10000, 0x20000),
    (0x20000, 0x40000),
)
_ASTRAL_RANGE = r"\U00010000-\U0010FFFF"


class PreTokenizerState(NamedTuple):
    """State carried between blocks.

    ``run`` is the character class of the unfinished pre-token, if any. ``held`` is buffered text not yet assigned to
    a pre-token.
    """

    run: str = ""
    held: str = ""


class StreamPreTokenizer:
    def __init__(self, special_tokens: Collection[str]):
        self._closed = {"", *_CONTRACTIONS, *special_tokens}
        self._longest_special = max(map(len, special_tokens), default=0)
        self._special = re.compile(f"({_regex_alternation(special_tokens)})")
        prefixes = {
            token[:length]
            for token in special_tokens
            for length in range(1, len(token))
        }
        self._special_start = re.compile(rf"(?:{_regex_alternation(prefixes)})\Z")

        bmp_classes = _build_character_classes(0x10000)
        full_classes = _build_character_classes(0x110000)
        self._classes = {
            name: re.compile(f"[{char_ranges}]")
            for name, char_ranges in full_classes.items()
        }
        alternatives = (
            *_CONTRACTIONS,
            # Fast path: classes limited to the Basic Multilingual Plane use a bitmap lookup, so try them first.
            f" ?[{bmp_classes[_LETTER]}]++(?![{_ASTRAL_RANGE}])",
            f" ?[^{''.join(bmp_classes.values())}{_ASTRAL_RANGE}]++(?![{_ASTRAL_RANGE}])",
            f" ?[{full_classes[_LETTER]}]+",
            f" ?[{full_classes[_DIGIT]}]+",
            f" ?[^{''.join(full_classes.values())}]+",
            f"[{full_classes[_SPACE]}]+(?![^{full_classes[_SPACE]}])",
            f"[{full_classes[_SPACE]}]+",
        )
        self._piece = re.compile("|".join(alternatives))

    def cut(
        self, state: PreTokenizerState, block: str, final: bool
    ) -> tuple[list[str], PreTokenizerState]:
        """Split the next block at pre-token boundaries and return the pieces with the updated state.

        The first piece continues the previous block's unfinished pre-token, and the last starts the next one.
        """
        parts = self._special.split(state.held + block)
        buffered = ""
        if not final and (
            prefix_match := self._special_start.search(
                parts[-1], len(parts[-1]) - self._longest_special
            )
        ):
            parts[-1], buffered = parts[-1][: prefix_match.start()], prefix_match[0]

        pieces = (
            self._piece.findall(state.run + parts[0])
            if state.run
            else ["", *self._piece.findall(parts[0])]
        )
        for special_token, plain_text in zip(parts[1::2], parts[2::2]):
            pieces += [special_token, *self._piece.findall(plain_text)]

        run_class, last_piece = "", pieces[-1]
        if final or last_piece in self._closed:
            pieces.append("")
        elif last_piece == "'":
            pieces[-1], buffered = "", last_piece + buffered
        elif last_piece in ("r", "v", "l") and pieces[-2] == "'":
            pieces[-2:], buffered = [""], "'" + last_piece + buffered
        elif (run_class := self._class_of(last_piece[-1])) == _SPACE:
            pieces[-1], buffered = last_piece[:-1], last_piece[-1] + buffered
            run_class = run_class if pieces[-1] else ""
        pieces[0] = pieces[0][len(state.run) :]
        return pieces, PreTokenizerState(run_class, buffered)

    def _class_of(self, character: str) -> str:
        return next(
            (
                name
                for name, pattern in self._classes.items()
                if pattern.match(character)
            ),
            _SIGN,
        )


def _regex_alternation(strings: Collection[str]) -> str:
    return "|".join(map(re.escape, sorted(strings))) or "(?!)"


def _build_character_classes(code_point_limit: int) -> dict[str, str]:
    """Build regex character class bodies for the letters, digits and whitespace below ``code_point_limit``."""
    classes = dict.fromkeys((_LETTER, _DIGIT, _SPACE), "")
    for name, first, last in _probe_class_ranges():
        if last < code_point_limit:
            classes[name] += rf"\U{first:08X}-\U{last:08X}"
    return classes


@cache
def _probe_class_ranges() -> list[tuple[str, int, int]]:
    """Probe ``tokenizers`` for each class's code point ranges, since its Unicode version differs from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [
        (name, range_start + start, range_start + stop - 1)
        for range_start, range_end in _PROBED_CODE_POINT_RANGES
        for _, (start, stop) in pre_tokenize(
            "".join(map(chr, range(range_start, range_end)))
        )
        for name in (_LETTER, _DIGIT, _SPACE)
        if len(pre_tokenize(name + chr(range_start + start))) == 1
    ]
