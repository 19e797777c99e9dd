"""Encoding whole texts through a public tokenizer, each distinct piece of text once.

Texts are cut where white space follows a letter or sign, and where a comma or full stop
follows a letter. No token of the supported tokenizers spans such a place, so encoding the
pieces one by one gives the ids of the whole text. A corpus repeats its words, so most
pieces are known already.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa

from comanda.llm.text_blocks import binary_array, byte_class, text_bytes

KNOWN_PIECES = 900_000  # pieces whose ids a worker remembers, the first ones it meets

_SPACE = byte_class([(0x20, 0x20), (0x0A, 0x0A)])
_STOP = byte_class([(0x2C, 0x2C), (0x2E, 0x2E)])
_SIGN = byte_class([(0x21, 0x7E)])
_LETTER = byte_class([(0x41, 0x5A), (0x61, 0x7A)])
_LATIN = byte_class([(0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF)])  # after 0xC3: letters, without the two signs

_LATIN_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SPACES_TO_ONE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def plain_words_only_lowered(definition: str) -> bool:
    """Whether a tokenizer's normalizer would do nothing to lower-case words of Latin letters.

    It may lower-case, compose accents and join white space, but no more.
    """
    steps = json.loads(definition).get("normalizer") or {}
    steps = steps.get("normalizers", [steps])
    return {"type": "Lowercase"} in steps and all(
        step in ({"type": "NFC"}, {"type": "Lowercase"}, _SPACES_TO_ONE) for step in steps)


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces begin (with the end of ``data`` last), and how many pieces lie before each text.

    A cut before white space needs a printable ASCII sign or a two-byte letter ahead
    of it. Where the character ahead could itself be white space (a no-break space,
    say) the text is not cut.
    """
    if not len(data):
        return np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    cut = np.zeros(len(data), bool)
    for marks, plain, after in ((_SPACE, _SIGN, None), (_STOP, _LETTER, _LATIN)):
        at = np.flatnonzero(marks[data[1:]]) + 1
        last, lead = data[at - 1], data[np.maximum(at - 2, 0)]
        two = (lead >= 0xC3) & (lead <= 0xDF) & (last >= 0x80) if after is None else (lead == 0xC3) & after[last]
        cut[at] |= plain[last] | two
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    places = np.flatnonzero(cut)
    return np.append(places, len(data)), np.searchsorted(places, offsets)


class Encoder:
    """Encodes blocks of texts with the tokenizers library, without added special tokens.

    Broadcast it to use it in tasks. A worker then builds the tokenizer once and remembers the
    pieces it meets, and gives up that memory when it gets tasks that don't use this encoder.
    """

    def __init__(self, definition: str, known_pieces: int = KNOWN_PIECES, lower_first: bool | None = None):
        self._definition = definition
        self._most = known_pieces
        self._lower_first = plain_words_only_lowered(definition) if lower_first is None else lower_first
        self._known: dict[bytes, bytes] = {}

    def __reduce__(self):
        return Encoder, (self._definition, self._most, self._lower_first)

    @cached_property
    def _tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self._definition)

    def piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        known = self._known
        tokenizer = self._tokenizer
        new = {p: p.decode() for p in pieces if p not in known}
        fresh = {}
        if self._lower_first:  # the normalizer takes a third of the time, and most pieces are plain words
            words = {p: text.lower() for p, text in new.items() if _LATIN_WORD.fullmatch(text)}
            normalizer, tokenizer.normalizer = tokenizer.normalizer, None
            fresh = self._coded(tokenizer, words)
            tokenizer.normalizer = normalizer
            new = {p: text for p, text in new.items() if p not in words}
        fresh |= self._coded(tokenizer, new)
        out = [known[p] if p in known else fresh[p] for p in pieces]
        if len(known) + len(fresh) <= self._most:
            known.update(fresh)
        return out

    @staticmethod
    def _coded(tokenizer, texts: dict[bytes, str]) -> dict[bytes, bytes]:
        out, pieces = {}, list(texts)
        for first in range(0, len(pieces), 2_000):
            part = pieces[first:first + 2_000]
            coded = tokenizer.encode_batch_fast([texts[p] for p in part], add_special_tokens=False)
            out.update((p, array("I", c.ids).tobytes()) for p, c in zip(part, coded, strict=True))
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the place where each text's ids begin.

        With ``end_id`` each text is followed by that id.
        """
        places, first = cut_pieces(data, offsets)
        coded = binary_array(data, places).dictionary_encode()
        each = pa.array(self.piece_ids(coded.dictionary.to_pylist()), pa.large_binary())
        raw, begins = text_bytes(each.take(coded.indices))
        ids, starts = raw.view("<u4"), begins[first] // 4
        if end_id is None:
            return ids, starts
        texts = np.arange(len(offsets))
        out = np.full(len(ids) + len(offsets) - 1, end_id, "<u4")
        out[np.arange(len(ids)) + np.repeat(texts[:-1], np.diff(starts))] = ids
        return out, starts + texts


def read_encoder(path: str, known_pieces: int = KNOWN_PIECES) -> Encoder:
    """The encoder for a tokenizer's JSON file, read once on the driver so that tasks need no file of their own."""
    with open(path, encoding="utf-8") as file:
        return Encoder(file.read(), known_pieces)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
