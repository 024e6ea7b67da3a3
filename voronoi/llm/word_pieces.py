"""Whole texts to ids with the tokenizers library, one word at a time where that is safe.

Tokenizers with word ends never join text across white space, and frequent words
come up again and again. So plain texts are cut into words, and every known word's ids are looked
up. Texts with unusual characters or added tokens go through the library as a whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

from voronoi.llm.bpe import byte_letters
from voronoi.llm.pieces import OTHER_CHARACTERS, PieceIds, pack

# How the library cuts texts before merging, and the same for texts without unusual characters.
_LIBRARY_CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’»)\]]*\Z""")


class WordPieceTokenizer:
    """The ids that the library gives; ``ends`` marks tokens that can end a sentence."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        parts = json.loads(definition)
        self.by_word = (
            bool(parts["model"].get("end_of_word_suffix"))
            and _LIBRARY_CUT in json.dumps(parts["pre_tokenizer"]).replace("\\\\", "\\")
            and [n.get("type") for n in (parts["normalizer"] or {}).get("normalizers", ())]
            == ["NFC", "Replace", "Lowercase"])
        self.added = re.compile("|".join(
            re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()) or r"\Z\A.")
        self.model = self.library.model
        self.letters = dict(enumerate(byte_letters()))
        self.words = PieceIds(lambda words: [self._merged(w) for w in words])
        self.pieces = PieceIds(lambda pieces: self.words.joined(
            [_WORD.findall(p) for p in pieces]), 100_000)
        self._mark_sentence_ends(parts["model"])

    def _mark_sentence_ends(self, model: dict) -> None:
        self.ends = np.zeros(self.library.get_vocab_size(), bool)
        self.digits = self.ends.copy()
        byte = {letter: number for number, letter in self.letters.items()}
        for token, number in model["vocab"].items():
            label = token.removesuffix(model.get("end_of_word_suffix") or "")
            text = bytes(byte.get(c, 63) for c in label).decode(errors="ignore")
            self.ends[number] = _SENTENCE_END.search(text) is not None
            self.digits[number] = text.isdigit()

    def _merged(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(self.letters)
        return pack([t.id for t in self.model.tokenize(spelled)])

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word or OTHER_CHARACTERS.search(text) or self.added.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)
        return self.pieces.of(text.lower().split())

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Places behind the last token of a sentence; a point before a digit ends none."""
        ends = self.ends[ids]
        ends[:-1] &= ~self.digits[ids[1:]]
        return np.flatnonzero(ends) + 1


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordPieceTokenizer:
    """The tokenizer of this Python worker; its words stay known from task to task."""
    return WordPieceTokenizer(definition)
