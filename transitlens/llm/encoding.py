"""Batch encoding that hands each distinct chunk of text to the tokenizer once.

Texts repeat their words, and a tokenizer never merges across certain places, such as
from a letter into the white space after it. A batch is therefore cut there, the
distinct chunks are encoded, and the ids of every text are put together from them.
The result equals encoding the whole text: a chunk is known by all of its bytes.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from transitlens.llm.buffers import mix, ranges, text_bytes

# Distinct chunks whose ids a worker remembers, and the bytes of long ones; beyond either the memory starts anew.
MAX_REMEMBERED = 1_500_000
MAX_LONG_BYTES = 64 << 20

_BYTE = np.arange(256)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _UPPER | ((_BYTE >= 97) & (_BYTE <= 122))
_PUNCTUATION = (_BYTE > 32) & (_BYTE < 127) & ~_LETTER & ~((_BYTE >= 48) & (_BYTE <= 57))
# A byte that no UTF-8 text has takes the place of zero, which stands for "nothing here".
PLAIN = np.where(_BYTE == 0, 255, _BYTE).astype(np.uint8)
_FOLDED = np.where(_SPACE, 0, np.where(_UPPER, _BYTE + 32, PLAIN)).astype(np.uint8)
# Keeps the first n bytes of a little-endian word.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG = np.uint64(0xFEFEFEFEFEFEFEFE)  # no text has this byte either
_SLOT_BITS = 21
_WORD_END = "</w>"  # of tokens that end a word
_JOINED = 256  # words that are encoded as one text


class ChunkEncoder:
    """Encodes Arrow string arrays chunk by chunk.

    ``fold`` has for each byte the one that stands for it: the same for bytes that the tokenizer does not
    tell apart, and 0 for white space that it drops. Subclasses say where chunks may begin.
    """

    def __init__(self, tokenizer: Tokenizer, fold: np.ndarray):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer, self.fold = tokenizer, fold
        self._forget()

    def _forget(self) -> None:
        # A chunk of up to 16 bytes is its own key of two words; a longer one is numbered by a dictionary.
        self.keys = np.zeros((2, 1 << _SLOT_BITS), np.uint64)
        self.entries = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.known = 0
        self.starts, self.lengths, self.ids = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32), np.zeros(1 << 18, np.uint32)
        self.used = 0  # of ids
        self.long: dict[bytes, int] = {}
        self.long_bytes = 0

    def encode_bytes(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (uint32), and the offsets where each text's ids begin and end."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        starts = self._chunk_starts(data, ends)
        entries = self._look_up(data, starts, np.append(starts[1:], len(data)))
        counts = self.lengths[entries]
        before = np.append(0, np.cumsum(counts, dtype=np.int64))
        return self.ids[ranges(self.starts[entries], counts)], before[np.searchsorted(starts, ends)]

    def _chunk_starts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def _chunk_keys(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two words for every chunk, equal only for chunks of the same bytes."""
        folded = np.append(self.fold[data], np.zeros(16, np.uint8))
        words = np.ndarray(len(data) + 9, "<u8", folded, strides=(1,))  # the eight bytes from each place on
        lengths = stops - starts
        first = words[starts] & _KEEP[np.minimum(lengths, 8)]
        second = np.zeros(len(starts), np.uint64)
        some = np.flatnonzero(lengths > 8)
        second[some] = words[starts[some] + 8] & _KEEP[np.minimum(lengths[some] - 8, 8)]
        for i in some[lengths[some] > 16]:
            chunk = folded[starts[i]:stops[i]].tobytes().rstrip(b"\0")
            if len(chunk) > 16:
                number = self.long.setdefault(chunk, len(self.long))
                self.long_bytes += len(chunk) * (number == len(self.long) - 1)
                first[i], second[i] = number, _LONG
        return first, second

    def _look_up(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The entry of every chunk; new chunks are encoded."""
        if self.known > MAX_REMEMBERED or self.long_bytes > MAX_LONG_BYTES:
            self._forget()
        first, second = self._chunk_keys(data, starts, stops)
        spread = mix(first + second * np.uint64(0x9E3779B97F4A7C15))
        slots = (spread >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        entries = self._at(slots, first, second)
        missed = np.flatnonzero(entries < 0)
        if len(missed):
            first, second = first[missed], second[missed]
            others = (spread[missed] & np.uint64((1 << _SLOT_BITS) - 1)).astype(np.int64)  # each key has two places
            found = self._at(others, first, second)
            new = np.flatnonzero(found < 0)
            if len(new):
                order = new[np.lexsort((second[new], first[new]))]
                begins = np.append(True, (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]]))
                one = order[begins]
                added = self._encode_new(data, starts[missed[one]], stops[missed[one]])
                found[order] = added[np.cumsum(begins) - 1]
                self._place(slots[missed[one]], first[one], second[one], added)
                left = self._at(slots[missed[one]], first[one], second[one]) < 0
                self._place(others[one[left]], first[one[left]], second[one[left]], added[left], replace=True)
            entries[missed] = found
        return entries

    def _at(self, slots: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The entries at slots that hold these very keys, and -1 for the others."""
        return np.where((self.keys[0, slots] == first) & (self.keys[1, slots] == second), self.entries[slots], -1)

    def _place(self, slots: np.ndarray, first: np.ndarray, second: np.ndarray, entries: np.ndarray, replace: bool = False) -> None:
        free = slice(None) if replace else self.entries[slots] < 0
        _, one = np.unique(slots[free], return_index=True)
        slots = slots[free][one]
        self.keys[0, slots], self.keys[1, slots], self.entries[slots] = first[free][one], second[free][one], entries[free][one]

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Encode chunks one by one; returns their entries."""
        texts = [data[a:b].tobytes().decode() for a, b in zip(starts, stops)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return self._remember(np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths)

    def _remember(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Keep the ids of new chunks, which lie end to end; returns their entries."""
        entries = self.known + np.arange(len(lengths))
        for name, needed in (("starts", self.known + len(lengths)), ("lengths", self.known + len(lengths)), ("ids", self.used + len(ids))):
            if needed > len(getattr(self, name)):
                setattr(self, name, np.resize(getattr(self, name), needed * 3 // 2))
        self.starts[entries], self.lengths[entries] = self.used + np.cumsum(lengths) - lengths, lengths
        self.ids[self.used:self.used + len(ids)] = ids
        self.known, self.used = self.known + len(lengths), self.used + len(ids)
        return entries


class WordEncoder(ChunkEncoder):
    """Encodes with a tokenizer file of the kind that lowers case, drops spaces and marks word ends."""

    def __init__(self, path: str):
        super().__init__(Tokenizer.from_file(path), _FOLDED)
        with open(path, encoding="utf-8") as f:
            # Texts with these go to the tokenizer whole: it looks for its added tokens before it
            # splits, and the lower case of a capital sigma depends on its neighbours.
            self.whole = [t["content"] for t in json.load(f)["added_tokens"]] + ["Σ"]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for text, i in vocabulary.items() if text.endswith(_WORD_END)]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's offsets. Null is empty."""
        texts = texts.fill_null("")
        data, ends = text_bytes(texts)
        searched = data.tobytes()
        marks = [mark for mark in self.whole if mark.encode() in searched]
        if not marks:
            return self.encode_bytes(data, ends)
        alone = np.any([pc.match_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in marks], axis=0)
        return self._encode_mixed(texts, alone)

    def _chunk_starts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        space = _SPACE[data]
        latin = np.zeros(len(data), bool)  # the second byte of an accented letter of western Europe
        latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = (space[:-1] & ~space[1:]) | ((_LETTER[data[:-1]] | latin[:-1]) & _PUNCTUATION[data[1:]])
        starts[ends[:-1]] = True
        return np.flatnonzero(starts[:-1])

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Encode words of Latin letters many at a time, as texts of words between spaces, and other chunks one by one."""
        lengths = stops - starts + 1
        places = np.cumsum(lengths) - lengths
        text = np.append(data, np.uint8(32))[ranges(starts, lengths)]
        text[places + lengths - 1] = 32
        letter = _LETTER[text] | _SPACE[text]
        accented = np.flatnonzero(text[:-1] == 0xC3)
        accented = accented[(text[accented + 1] != 0x97) & (text[accented + 1] != 0xB7)]
        letter[accented] = letter[accented + 1] = True
        words = np.logical_and.reduceat(letter, places) & ~_SPACE[text[places]]
        entries = np.zeros(len(starts), np.int64)
        if words.any():
            chosen = text[np.repeat(words, lengths)]
            cuts = np.append(0, np.cumsum(lengths[words]))[np.append(np.arange(0, words.sum(), _JOINED), words.sum())]
            joined = [chosen[a:b].tobytes().decode() for a, b in zip(cuts[:-1], cuts[1:])]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            last = np.flatnonzero(self.ends_word[ids])
            if len(last) == words.sum():  # each word has one end
                entries[words] = self._remember(ids, np.diff(last, prepend=-1))
            else:
                words[:] = False
        if not words.all():
            entries[~words] = super()._encode_new(data, starts[~words], stops[~words])
        return entries

    def _encode_mixed(self, texts: pa.Array, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        flat, ends = self.encode_bytes(*text_bytes(texts.filter(pa.array(~alone))))
        parts, rest = [], iter(range(len(ends) - 1))
        for text, whole in zip(texts, alone):
            if whole:
                parts.append(np.array(self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32))
            else:
                i = next(rest)
                parts.append(flat[ends[i]:ends[i + 1]])
        return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
