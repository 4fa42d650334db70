"""Token ids of whole texts from a tokenizer file, with each distinct word encoded once.

A tokenizer that drops white space before it splits a text never joins characters across a space or
a line feed. So a text's ids are those of its space-separated parts, one after the other, and parts
that were seen before need no encoding. Memory is bounded: the parts are forgotten beyond a number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np

#: Parts and words remembered by a task's process.
MOST_PARTS, MOST_WORDS = 800_000, 1_000_000
#: A line of lowered Latin letters with a run of signs behind them, or any other line. The tokenizer lowers letters first too, and makes one word of each run.
_PLAIN = re.compile(r"^(?:([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)|.*)$", re.MULTILINE)
_TOGETHER = 256
#: Characters of text worked on at a time.
_CHARACTERS = 4 << 20


class _Places(dict):
    """The place of each text, in order of first use."""

    def __missing__(self, text: str) -> int:
        place = self[text] = len(self)
        return place


class _Known:
    """Ids of texts seen before, one after the other."""

    def __init__(self):
        self.places, self.ids, self.starts = _Places(), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def new(self) -> list[str]:
        """The texts that have a place but no ids yet."""
        return list(islice(reversed(self.places), len(self.places) + 1 - len(self.starts)))[::-1]

    def add(self, found: list[np.ndarray]) -> None:
        if found:
            self.ids = np.concatenate([self.ids, *found])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])

    def gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids at some places, one after the other, and where those of each end."""
        starts = self.starts[places]
        lengths = self.starts[places + 1] - starts
        after = np.cumsum(lengths)
        return self.ids[np.repeat(starts - after + lengths, lengths) + np.arange(after[-1] if len(after) else 0)], after


class PartTokenizer:
    """Encodes texts as `Tokenizer.encode(text, add_special_tokens=False)` does."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends_word[number] = token.endswith("</w>")
        self.words = _Known()
        self._forget()

    def _forget(self) -> None:
        self.parts = _Known()

    def _whole(self, parts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def split(self, text: str) -> list[str]:
        """The parts of a text that can be encoded one by one."""
        return text.replace("\n", " ").split(" ")

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of words and runs of signs, many in one call."""
        found = []
        for at in range(0, len(words), _TOGETHER):
            group = words[at:at + _TOGETHER]
            ids = self._whole([" ".join(group)])[0]
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            found += [ids[start:end] for start, end in zip([0, *ends], ends)] if len(ends) == len(group) else self._whole(group)
        return found

    def encode_parts(self, parts: list[str]) -> list[np.ndarray]:
        """The ids of each part."""
        if len(self.words.places) > MOST_WORDS:
            self.words = _Known()
        split = _PLAIN.findall("\n".join(parts).lower())
        places = np.fromiter(map(self.words.places.__getitem__, chain.from_iterable(split)), np.int64, 2 * len(split))
        self.words.add(self._encode_words(self.words.new()))
        ids, ends = self.words.gather(places)
        ends = ends[1::2].tolist()
        found = [ids[start:end] for start, end in zip([0, *ends], ends)]
        others = [i for i, (word, _) in enumerate(split) if not word]
        for i, own in zip(others, self._whole([parts[i] for i in others])):
            found[i] = own
        return found

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as 32-bit numbers."""
        return (ids for ids, _ in self._encode(texts))

    def _encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text, and the places of its parts."""
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and size < _CHARACTERS:
                size += len(texts[end])
                end += 1
            yield from self._encode_some(texts[at:end])
            at = end

    def _encode_some(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(self.parts.places) > MOST_PARTS:
            self._forget()
        split = [self.split(text) for text in texts]
        places = np.fromiter(map(self.parts.places.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        if new := self.parts.new():
            self.parts.add(self.encode_parts(new))
        at = 0
        for parts in split:
            own = places[at:at + len(parts)]
            yield self.parts.gather(own)[0], own
            at += len(parts)


@lru_cache(1)
def part_tokenizer(path: str) -> PartTokenizer:
    """The tokenizer of a file, loaded once a process."""
    return PartTokenizer(path)
