"""Token ids of texts, from a saved tokenizer of the `tokenizers` library."""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_WORDS_PER_BATCH = 4096
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_LATIN_WORD_PATTERN = re.compile(f"[{_LATIN_LETTERS}]+")


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer's definition, and the id that closes every document.

    Set `by_word` for a tokenizer that drops white space and encodes each run of letters on its own.
    Each distinct word of a batch is then encoded once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool
    id_type: np.dtype

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> TokenizerConfig:
        """Read a tokenizer's JSON file. It travels with the job, so executors need no copy."""
        definition = Path(path).read_text(encoding="utf-8")
        largest_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, by_word, np.min_scalar_type(largest_id))


class Encoder:
    """Encodes the texts of one task."""

    def __init__(self, tokenization: TokenizerConfig) -> None:
        self._tokenization = tokenization
        self._tokenizer = Tokenizer.from_str(tokenization.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(
        self, slabs: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slab of UTF-8 texts, their ids end to end, each closed by the end id, and their counts."""
        decoded = (
            [text.decode(errors="replace") for text in slab.to_pylist()]
            for slab in slabs
        )
        if self._tokenization.by_word:
            lists = self._encode_by_word(decoded)
        else:
            lists = (self._lists(map(self._encode_whole, texts)) for texts in decoded)
        for encoded in lists:
            bounds = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), bounds[1:], self._tokenization.end_id
            )
            yield ids, np.diff(bounds) + 1

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_word(self, slabs: Iterable[list[str]]) -> Iterator[pa.ListArray]:
        """Words are numbered slab by slab, in tables that fit the cache, and then across all slabs."""
        numbered = [
            _dictionary_encode_words(pa.array(texts, pa.string())) for texts in slabs
        ]
        words = pa.concat_arrays([texts.values.dictionary for texts in numbered])
        parts = _dictionary_encode_words(self._detach_punctuation(words))
        word_ids = _look_up_token_ids(
            parts, self._lists(self._encode_words(parts.values.dictionary))
        )
        for texts in numbered:
            yield _look_up_token_ids(texts, word_ids)
            word_ids = word_ids[len(texts.values.dictionary) :]

    def _encode_words(self, words: pa.Array) -> Iterator[list[int]]:
        """Plain letters go straight to the model, since normalising and splitting take most of the time."""
        tokenize = self._tokenizer.model.tokenize
        is_plain = _LATIN_WORD_PATTERN.fullmatch
        spelling = {ord(letter): self._spell(letter) for letter in _LATIN_LETTERS}
        stretches = (
            words[at : at + _WORDS_PER_BATCH]
            for at in range(0, len(words), _WORDS_PER_BATCH)
        )
        for word in chain.from_iterable(
            some.to_numpy(zero_copy_only=False) for some in stretches
        ):
            if is_plain(word):
                yield [token.id for token in tokenize(word.translate(spelling))]
            else:
                yield self._encode_whole(word)

    def _spell(self, letter: str) -> str:
        """A letter as the tokenizer's model gets to see it."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        [(spelled, _)] = splitter.pre_tokenize_str(
            normalizer.normalize_str(letter) if normalizer else letter
        )
        return spelled

    def _detach_punctuation(self, words: pa.Array) -> pa.Array:
        """Put a space between a-z and a following mark that no special token holds, to leave fewer words."""
        special = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        is_mark = np.isin(
            np.arange(256),
            [ord(mark) for mark in string.punctuation if mark not in special],
        )
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        marks = (
            np.flatnonzero(
                is_mark[data[1:]] & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
            )
            + 1
        )
        moved = (offsets + np.searchsorted(marks, offsets)).astype(np.int32)
        spaced = np.insert(data, marks, ord(" "))
        return pa.StringArray.from_buffers(
            len(words), pa.py_buffer(moved), pa.py_buffer(spaced)
        )

    def _lists(self, encoded: Iterable[list[int]]) -> pa.ListArray:
        ids = array(self._tokenization.id_type.char)
        offsets = array("i", [0])
        for some in encoded:
            ids.fromlist(some)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _dictionary_encode_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, as numbers into one dictionary."""
    words = pc.ascii_split_whitespace(texts)
    return pa.ListArray.from_arrays(words.offsets, words.values.dictionary_encode())


def _look_up_token_ids(texts: pa.ListArray, word_ids: pa.ListArray) -> pa.ListArray:
    """The ids of each text, from the ids of the words in its dictionary."""
    ids = word_ids.take(texts.values.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(texts.offsets), ids.values)
