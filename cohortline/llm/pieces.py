"""Pre-tokenization: splitting texts into the pieces that a tokenizer encodes separately."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex

from cohortline.llm.arrays import to_binary_array, counts_to_offsets, run_start_mask
from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# The GPT-2 pre-tokenization pattern and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = "s", "t", "re", "ve", "m", "ll", "d"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# The first code point of each UTF-8 width (1-4 bytes), and the surrogateescape range for undecodable bytes.
_UTF8_WIDTH_STARTS = 0, 0x80, 0x800, 0x10000
_ESCAPED_BYTES = slice(0xDC80, 0xDD00)


def split_by_pattern(bodies: Sequence[bytes], pattern: str) -> pa.LargeListArray:
    """Return the matches of ``pattern`` in each text. The pattern must not contain capturing groups."""
    matches = (
        regex.findall(pattern, body.decode(errors="surrogateescape"), concurrent=False)
        for body in bodies
    )
    pieces = [
        [piece.encode(errors="surrogateescape") for piece in text_matches]
        for text_matches in matches
    ]
    return pa.array(pieces, pa.large_list(pa.large_binary()))


class StandardSplitter:
    """Vectorised ``SPLIT_PATTERN`` splitter that compares adjacent character classes to avoid per-match objects."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._kinds = np.full(len(code_points), _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\s+"),
        ):
            for run in regex.finditer(pattern, characters):
                self._kinds[run.start() : run.end()] = char_class
        self._widths = np.searchsorted(
            _UTF8_WIDTH_STARTS, code_points, side="right"
        ).astype(np.uint8)
        self._widths[_ESCAPED_BYTES] = 1

    def __call__(self, bodies: Sequence[bytes]) -> pa.LargeListArray:
        texts = [body.decode(errors="surrogateescape") for body in bodies]
        code_points = np.frombuffer(
            "".join([*texts, "\0"]).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        text_starts = counts_to_offsets([len(text) for text in texts])
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[text_starts] = True
        piece_starts = np.flatnonzero(self._opens_piece(code_points, is_text_start))
        pieces = to_binary_array(
            b"".join(bodies),
            counts_to_offsets(self._widths.take(code_points))[piece_starts],
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(piece_starts, text_starts), pieces
        )

    def _opens_piece(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        is_piece_start = run_start_mask(char_classes) | is_text_start
        # Split off the last whitespace character before non-whitespace. A plain space joins the next piece.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & is_piece_start[1:] & ~is_text_start[1:]
        )
        is_piece_start[last_spaces], is_piece_start[last_spaces + 1] = (
            True,
            code_points[last_spaces] != ord(" "),
        )
        apostrophes = np.flatnonzero(is_piece_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_piece_start
