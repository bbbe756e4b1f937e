"""Hashed word shingles of whole batches of texts.

A word is a run of letters and digits of any script in lower case; punctuation,
symbols and white space only separate words. A text is the multiset of its runs of five words. To treat it
as a plain set, equal shingles are numbered, so that the size of an intersection is
the sum of the smaller counts.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from transitlens.llm.buffers import mix, span_hashes, text_bytes

SHINGLE_WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
# All characters that have case or separate words lie below; those above are ideographs.
_CHARACTERS = [chr(c) for c in range(0x20000)]
_WORD = np.array([unicodedata.category(c)[0] in "LMN" for c in _CHARACTERS])
_LOWER = np.array([ord(c.lower()[0]) for c in _CHARACTERS], np.uint64)
_LOWER[ord("ς")] = ord("σ")  # both are the lower case of one capital
# A random value for each character, the same for both cases of a letter.
_VALUE = mix(_LOWER + _STEP)


def _characters(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, and the offsets of texts in them."""
    if not len(data) or data.max() < 128:
        return data, ends
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[begins].astype(np.int32)
    longer = np.flatnonzero(codes >= 0xC0)
    lead, at = codes[longer], begins[longer]
    second, third, fourth = (np.take(data, at + k, mode="clip").astype(np.int32) & 63 for k in (1, 2, 3))
    codes[longer] = np.where(
        lead < 0xE0, (lead & 31) << 6 | second,
        np.where(lead < 0xF0, (lead & 15) << 12 | second << 6 | third, (lead & 7) << 18 | second << 12 | third << 6 | fourth),
    )
    return codes, np.searchsorted(begins, ends)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of all texts, and the offsets of each text's words."""
    data, ends = _characters(*text_bytes(texts))
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.take(_WORD, data, mode="clip")
    values = np.take(_VALUE, data, mode="clip")
    above = np.flatnonzero(data >= len(_VALUE)) if data.dtype != np.uint8 else []
    if len(above):
        inside[above + 1], values[above] = True, mix(data[above].astype(np.uint64) + _STEP)
    # A text's last word does not run on into the next text.
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    return span_hashes(values, starts, stops), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit elements of every text's shingle multiset end to end, and each text's offsets.

    A text of fewer words than a shingle is one shingle of all its words; one without words is empty.
    """
    hashes, ends = word_hashes(texts)
    counts = np.diff(ends)
    made = np.where(counts >= words, counts - words + 1, counts > 0)
    owner = np.repeat(np.arange(len(counts)), made)
    first = ends[owner] + np.arange(len(owner)) - (np.cumsum(made) - made)[owner]
    # Zeroes stand for the words that a short text lacks.
    padded = np.append(hashes, np.zeros(words, np.uint64))
    joined = np.zeros(len(owner), np.uint64)
    for k in range(words):
        word = padded[first + k]
        word[first + k >= ends[owner + 1]] = 0
        joined = mix(joined + word + _STEP)
    order = np.lexsort((joined, owner))
    joined = joined[order]
    new = np.append(True, (joined[1:] != joined[:-1]) | (owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, bool)
    place = np.arange(len(owner))
    nth = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(joined + nth.astype(np.uint64) * _STEP), np.append(0, np.cumsum(made))
