"""Encoding and decoding with a SentencePiece model on the tokenizers library.

The model file is read as plain protobuf fields, and its pieces, scores, byte fallback and normaliser
are rebuilt for the tokenizers library, which encodes batches of parts. Each distinct part of a text
is encoded once, decoded again, and compared with what SentencePiece itself makes of it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.common import documents, map_batches, only
from ridescope.llm.tokens import PartTokenizer

SPACE = "▁"
#: Piece types and model types of the file format.
UNKNOWN, CONTROL, BYTE = 2, 3, 6
UNIGRAM, BPE = 1, 2
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")


def _number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        value, shift, at = value | (byte & 127) << shift, shift + 7, at + 1
        if byte < 128:
            return value, at


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) of each field of a protobuf message."""
    at = 0
    while at < len(data):
        key, at = _number(data, at)
        if key & 7 == 0:
            value, at = _number(data, at)
        else:
            size, at = {1: (8, at), 5: (4, at)}[key & 7] if key & 7 != 2 else _number(data, at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


@dataclass
class Model:
    """What a model file holds: pieces as (text, score, type), the kind of model and its normaliser."""

    pieces: list[tuple[str, float, int]]
    kind: int
    charsmap: bytes
    dummy_prefix: bool
    single_spaces: bool

    @classmethod
    def read(cls, path: str) -> Model:
        with open(path, "rb") as file:
            fields = list(message_fields(file.read()))
        pieces = []
        for piece in (dict(message_fields(value)) for number, value in fields if number == 1):
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
        trainer, normalizer = (dict(message_fields(dict(fields).get(number, b""))) for number in (2, 3))
        return cls(pieces, trainer.get(3, UNIGRAM), normalizer.get(2, b""), bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))

    def tokenizer(self):
        """The same model for the tokenizers library, for text whose spaces are marked already."""
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        numbers = {text: number for number, (text, _, _) in enumerate(self.pieces)}
        unknown = next(number for number, piece in enumerate(self.pieces) if piece[2] == UNKNOWN)
        by_byte = any(kind == BYTE for _, _, kind in self.pieces)
        if self.kind == UNIGRAM:
            made = Tokenizer(models.Unigram([(text, score) for text, score, _ in self.pieces], unk_id=unknown, byte_fallback=by_byte))
        else:
            usable = {text for text, _, kind in self.pieces if kind not in (UNKNOWN, CONTROL, BYTE)}
            merges = [(-score, numbers[text], text[:cut], text[cut:]) for text, score, _ in self.pieces if text in usable
                      for cut in range(1, len(text)) if text[:cut] in usable and text[cut:] in usable]
            made = Tokenizer(models.BPE(numbers, [pair[2:] for pair in sorted(merges)], unk_token=self.pieces[unknown][0],
                                        fuse_unk=True, byte_fallback=by_byte))
        if self.separable:
            made.pre_tokenizer = pre_tokenizers.Split(Regex(_CHUNK.pattern), "isolated")
        return made

    @cached_property
    def separable(self) -> bool:
        """Whether no piece reaches from one word into the next, so that words can be encoded one by one."""
        return self.dummy_prefix and not any(SPACE in text.lstrip(SPACE) for text, _, _ in self.pieces)


class SentencePieceCodec(PartTokenizer):
    """Encodes and decodes texts as SentencePiece does, with each distinct part encoded once."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import normalizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = Model.read(path)
        self.tokenizer, self.original = self.model.tokenizer(), SentencePieceProcessor(model_file=path)
        self.normalizer = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        self.opens_part = np.array([text.startswith(SPACE) for text, _, _ in self.model.pieces])
        self._forget()

    def _forget(self) -> None:
        super()._forget()
        self.faults = np.zeros((0, 2), bool)

    def normalized(self, text: str) -> str:
        """A text as the model sees it before spaces are marked."""
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return re.sub(" +", " ", text).strip(" ") if self.model.single_spaces else text

    def split(self, text: str) -> list[str]:
        text = self.normalized(text)
        if not text:
            return []
        if not self.model.separable:
            return [text]
        if SPACE not in text:
            parts = text.split(" ")
            if "" not in parts:
                return parts
        return [part[1:] for part in _CHUNK.findall(SPACE + text.replace(" ", SPACE))]

    def encode_parts(self, parts: list[str]) -> list[np.ndarray]:
        """The ids of each part; where the two libraries differ, SentencePiece's."""
        mark = SPACE if self.model.dummy_prefix else ""
        marked = [mark + part.replace(" ", SPACE) for part in parts]
        found: list[np.ndarray | None] = [None] * len(parts)
        if self.model.separable:
            plain = [i for i, part in enumerate(parts) if part and SPACE not in part]
            groups = [plain[at:at + 256] for at in range(0, len(plain), 256)]
            for group, ids in zip(groups, self._whole(["".join(marked[i] for i in group) for group in groups])):
                starts = np.flatnonzero(self.opens_part[ids])
                if len(starts) == len(group):
                    for i, a, b in zip(group, starts, [*starts[1:], len(ids)]):
                        found[i] = ids[a:b]
        rest = [i for i, part in enumerate(found) if part is None]
        for i, part in zip(rest, self._whole([marked[i] for i in rest])):
            found[i] = part
        plain_text = [part.replace(SPACE, " ") for part in parts]
        expected = self._expected(plain_text)
        differs = [ids.tolist() != wanted for ids, wanted in zip(found, expected)]
        found = [np.array(wanted, np.uint32) if bad else ids for ids, wanted, bad in zip(found, expected, differs)]
        lossy = [self.decode(ids) != text for ids, text in zip(found, plain_text)]
        self.faults = np.concatenate([self.faults, np.stack([differs, lossy], axis=1)]) if parts else self.faults
        return found

    def encode_with_faults(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text, and whether any part's ids differed between the libraries, or lost text."""
        for ids, places in self._encode(texts):
            yield ids, self.faults[places].any(axis=0)

    def _expected(self, texts: list[str]) -> list[list[int]]:
        found = self.original.encode([t or "." for t in texts], num_threads=1)
        alone = self.original.piece_to_id(SPACE)
        return [ids if text else [alone] for ids, text in zip(found, texts)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids."""
        data = b"".join(map(self._bytes.__getitem__, ids.tolist()))
        text = data.decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text.startswith(" ") else text

    @cached_property
    def _bytes(self) -> list[bytes]:
        return [bytes([int(text[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else " ⁇ ".encode() if kind == UNKNOWN
                else text.replace(SPACE, " ").encode() for text, _, kind in self.model.pieces]


@lru_cache(1)
def codec(path: str) -> SentencePieceCodec:
    """The codec of a model file, loaded once a process."""
    return SentencePieceCodec(path)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id and ids of each row's text; a null text counts as empty and has no ids."""
    def work(batch: pa.RecordBatch) -> dict:
        ids = [x.astype(np.int32) for x, _ in codec(model_file).encode_with_faults([t or "" for t in batch["text"].to_pylist()])]
        return {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))}

    return map_batches(only(docs, "doc_id", "text"), work, "doc_id bigint, ids array<int>")


def decode(rows: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text of each row's ids; null ids count as none and give an empty text."""
    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "text": pa.array([codec(model_file).decode(np.array(ids or [], np.int64)) for ids in batch["ids"].to_pylist()], pa.string())}

    return map_batches(only(rows, "doc_id", "ids"), work, "doc_id bigint, text string")


def token_report(docs: DataFrame, model_file: str) -> DataFrame:
    """How each row's text encodes: doc_id, tokens, ids_key (a hash of the ids), same_ids and round_trip.

    same_ids tells whether both libraries gave the same ids for every part (SentencePiece's are used
    where not), round_trip whether decoding gives the text back. Rows with a null or empty text have no
    tokens; any other row is encoded whole.
    """
    def work(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch["text"].to_pylist()]
        own = codec(model_file)
        out = [(len(ids), xxhash.xxh3_64_intdigest(ids.tobytes()) - (1 << 63), not faults[0], not faults[1] and own.normalized(text) == text and SPACE not in text)
               for text, (ids, faults) in zip(texts, own.encode_with_faults(texts))]
        kinds = {"tokens": pa.int64(), "ids_key": pa.int64(), "same_ids": pa.bool_(), "round_trip": pa.bool_()}
        return {"doc_id": batch["doc_id"]} | {name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(kinds.items())}

    return map_batches(only(docs, "doc_id", "text"), work, "doc_id bigint, tokens bigint, ids_key bigint, same_ids boolean, round_trip boolean")


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded; the model is one of the folder TOKENIZER_DIR."""
    return token_report(documents(spark, data_dir), model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
