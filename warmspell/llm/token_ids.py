"""Token ids of many texts by a public tokenizer file, encoding each distinct word once."""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from warmspell.llm.text import as_strings, gather_runs, offsets_of, slices, space_words

LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"
MARKS = ".,;:!?|*$%&#()-"
# Words whose ids a process keeps for later calls; then it starts afresh.
REMEMBERED = 200_000
# Bytes of text encoded at a time: words, their places and all that is known of each take many times as much.
LOT_BYTES = 1 << 20


def _packed(ids: list[int]) -> bytes:
    """Token ids as bytes, which take a fraction of the memory of a list of numbers."""
    return array("I", ids).tobytes()


def _joined(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and how many each item has."""
    sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
    return np.frombuffer(b"".join(ids), dtype=np.uint32), sizes // 4


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Where the tokenizer drops white space, a text's ids are those of its words in order, so
    each distinct word is encoded once per lot of texts. Words of plain Latin letters, with or without
    marks after them, skip the tokenizer's text clean-up: what it makes of each letter is looked
    up when the encoder is built. Both shortcuts are used only if the tokenizer shows, on the
    characters in question, that they change nothing.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids(" a\t\n b.  c\r\x0b\x0cd ") == ids("a") + ids("b.") + ids("c") + ids("d")
        self.letters = self._plain_letters() if self.by_word else {}
        self.known: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def _plain_letters(self) -> dict[int, str]:
        every = LETTERS + LETTERS.upper().replace("SS", "")
        found = {ord(c): "".join(self._pieces(c)) for c in every}
        whole = self._pieces(every) == ["".join(found[ord(c)] for c in every)]
        apart = all(self._pieces(f"{c}{m}") == [found[ord(c)], *self._pieces(m)] for c in every for m in MARKS)
        return found if whole and apart else {}

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        known, tokenize, out = self.known, self.tokenizer.model.tokenize, []
        for word in "\n".join(words).translate(self.letters).split("\n"):
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[word] = _packed([t.id for t in tokenize(word)]) if word else b""
            out.append(ids)
        return out

    def _encode_each(self, words: list[str]) -> list[bytes]:
        return [_packed(e.ids) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each of some distinct words, one after another, and their bounds."""
        if self.letters:
            marks = pc.utf8_ltrim(words, characters="".join(map(chr, self.letters)))
            stems = pc.utf8_rtrim(words, characters=MARKS)
            size = lambda column: pc.binary_length(column).to_numpy()
            plain = (size(marks) + size(stems) == size(words)) & (size(stems) > 0)
            stems = pc.if_else(pa.array(plain), stems, "")
            rest = pc.if_else(pa.array(plain), marks, words)
        else:
            stems, rest = pa.array([""] * len(words), pa.string()), words
        stems, rest = pc.dictionary_encode(stems), pc.dictionary_encode(rest)
        ids = self._encode_plain(stems.dictionary.to_pylist()) if len(stems.dictionary) else []
        ids += self._encode_each(rest.dictionary.to_pylist())
        flat, counts = _joined(ids)
        parts = np.stack([stems.indices.to_numpy(), rest.indices.to_numpy() + len(stems.dictionary)], axis=1).ravel()
        starts = offsets_of(counts)[:-1]
        return flat[gather_runs(starts[parts], counts[parts])], offsets_of(counts[parts].reshape(-1, 2).sum(axis=1))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another (unsigned 32-bit), and each text's bounds in them.

        NULL counts as the empty text. ``end_id`` is added after each text. Texts are encoded in lots
        of about ``LOT_BYTES``, so beyond the ids themselves little memory is needed however many there are.
        """
        lots = [self._encode_lot(lot.column("text"), end_id)
                for lot in slices([pa.record_batch([texts], names=["text"])], max_bytes=LOT_BYTES)]
        ids, bounds = zip((np.zeros(0, np.uint32), np.zeros(1, np.int64)), *lots)
        return np.concatenate(ids), offsets_of(np.concatenate([np.diff(b) for b in bounds]))

    def _encode_lot(self, texts: pa.Array, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        if self.by_word:
            words, bounds = space_words(texts)
            distinct = pc.dictionary_encode(words)
            flat, at = self._encode_words(distinct.dictionary)
            codes = distinct.indices.to_numpy()
            counts = np.diff(at)[codes]
            starts = at[:-1][codes]
        else:
            flat, counts = _joined(self._encode_each(as_strings(texts).to_pylist()))
            starts, bounds = offsets_of(counts)[:-1], np.arange(len(counts) + 1)
        if end_id is not None:
            starts = np.insert(starts, bounds[1:], len(flat))
            counts = np.insert(counts, bounds[1:], 1)
            flat = np.append(flat, np.uint32(end_id))
            bounds = bounds + np.arange(len(bounds))
        return flat[gather_runs(starts, counts)], offsets_of(counts)[bounds]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    return TextEncoder(path)
