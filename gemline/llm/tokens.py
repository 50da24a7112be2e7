"""Token ids of many texts from a tokenizer file, with words encoded once."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

from gemline.llm.remembered import Remembered

#: Bytes that the ids of words may take in a worker, about.
WORD_BYTES = 64 << 20
#: Longer words are not remembered.
WORD_CHARS = 64

#: Western letters, then ASCII punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")
#: A full stop or comma alone between such a letter and white space.
_ENDING = re.compile(r"[.,](?<=[A-Za-zÀ-ÖØ-öø-ÿ].)(?=[ \n])")
#: Byte-level vocabularies write bytes that do not print as characters from 256 on, in order.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}
_PROBE = ["Straße,", "ÉCOLE!!", "à", "Word", "(", "thening$$$", "Ñandú."]


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    Such a text has the ids of its words one after another, so each distinct
    word is encoded once. Ids are little-endian unsigned 16-bit numbers.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the tokenizer has more than 65,536 ids")
        self.model = self.tokenizer.model
        self.known = Remembered(WORD_BYTES)
        # Plain words may go straight to the vocabulary's merges, where the tokenizer treats them so.
        self.direct = True
        self.direct = all(self._learn(word) == self._full(word) for word in _PROBE)
        self.known = Remembered(WORD_BYTES)

    def _full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u2").tobytes()

    def _plain(self, letters: str, marks: str) -> bytes:
        if letters and marks:
            return self._learn(letters.lower()) + self._learn(marks)
        part = letters.lower() or marks
        written = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        ids = [token.id for token in self.model.tokenize(written)] if part else []
        return struct.pack(f"<{len(ids)}H", *ids)

    def _learn(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is not None:
            return ids
        plain = _PLAIN.fullmatch(word) if self.direct else None
        ids = self._plain(*plain.groups()) if plain else self._full(word)
        if len(word) <= WORD_CHARS:
            self.known.add(word, ids)
        return ids

    @staticmethod
    def _with_fewer_words(text: str) -> str:
        """A text with the same ids whose words differ less: in lower case, and apart from the mark behind them."""
        try:
            # Beyond these characters, lower case may depend on the neighbours.
            text.encode("latin-1")
            text = text.lower()
        except UnicodeEncodeError:
            pass
        return _ENDING.sub(r" \g<0>", text)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; none for a null or blank one."""
        for text in texts:
            plain = self._with_fewer_words(text or "") if self.direct else text or ""
            words = plain.replace("\n", " ").split(" ")
            found = list(map(self.known.recent.get, words))
            if None in found:
                found = [self._learn(word) if ids is None else ids for word, ids in zip(words, found, strict=True)]
            yield b"".join(found)
