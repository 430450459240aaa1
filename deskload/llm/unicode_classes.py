"""Split text using the Unicode 16.0 letter and number classes, regardless of the installed ``regex`` version.

Token ids depend on where a text is split, so they would otherwise change with each Unicode release. The version is
pinned to match tiktoken. Most of the data comes from Python's own Unicode tables, which must not be newer than 16.0.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import regex

SUPPORTED_UNICODE_VERSIONS = ("15.0.0", "15.1.0", "16.0.0")
# Letter and number code points added in Unicode 15.1 and 16.0.
ADDED_CODE_POINTS = {
    "L": """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
        11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0
        2EBF0-2EE5D""",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
# Characters whose class (letter, number or neither) is the same in every Unicode version.
SUBSTITUTE_CHARS = {
    "L": "\N{HEBREW LETTER ALEF}",
    "N": "\N{ARABIC-INDIC DIGIT ZERO}",
    "": "\uffff",
}


def split(pattern: regex.Pattern, text: str) -> list[str]:
    """Return all matches of ``pattern``. Characters that ``regex`` would misclassify are matched via a substitute."""
    if not text.isascii():
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if not np.array_equal(
            substituted := _build_substitution_table().take(code_points), code_points
        ):
            return [
                text[slice(*match.span())]
                for match in pattern.finditer(_decode_code_points(substituted))
            ]
    return pattern.findall(text)


@cache
def _build_substitution_table() -> np.ndarray:
    """Map each code point to itself, or to a substitute of the correct class if ``regex`` would misclassify it."""
    if unicodedata.unidata_version not in SUPPORTED_UNICODE_VERSIONS:
        raise RuntimeError(
            f"Unicode 16.0 cannot be derived from this Python's {unicodedata.unidata_version}"
        )
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = _decode_code_points(code_points)
    expected = np.frombuffer(
        "".join(map(unicodedata.category, all_chars))[::2].encode("utf-32-le"), "<U1"
    )
    expected = np.where(np.isin(expected, list(ADDED_CODE_POINTS)), expected, "")
    actual = np.full(len(code_points), "")
    for category, hex_ranges in ADDED_CODE_POINTS.items():
        for bounds in (hex_range.split("-") for hex_range in hex_ranges.split()):
            expected[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = category
        for match in regex.finditer(rf"\p{{{category}}}+", all_chars):
            actual[slice(*match.span())] = category
    for category, substitute in SUBSTITUTE_CHARS.items():
        code_points[(expected == category) & (actual != category)] = ord(substitute)
    return code_points


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le", "surrogatepass")
