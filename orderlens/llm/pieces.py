"""SentencePiece encoding with the byte span that every piece has in the original text.

The text is normalised as the model asks: at each position the longest prefix found in the
model's compiled character map is replaced, and every byte of the result remembers the
source bytes that it stands for. Piece lengths, added up over the normalised bytes, then
give each piece's span in the original UTF-8 text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import sentencepiece
from pyspark.sql import SparkSession
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*")
MAX_CACHED = 200_000


@dataclass(frozen=True)
class PieceModel:
    """A model file's bytes, small enough to travel with every task."""

    proto: bytes


def read_model(spark: SparkSession, path: str) -> PieceModel:
    """The model at ``path``: a local file of the Spark driver or any location that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return PieceModel(file.read())
    return PieceModel(bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]))


class CharacterMap:
    """Replacements compiled into a model: a double-array trie of byte strings and their substitutes."""

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.substitutes = compiled[4 + size :]

    def longest_prefix(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and substitute of the longest mapped string that begins at ``start``."""
        if not self.units:
            return None
        found = None
        place = self._offset(self.units[0])
        for position in range(start, len(data)):
            place ^= data[position]
            unit = self.units[place]
            if unit & 0x800000FF != data[position]:
                break
            place ^= self._offset(unit)
            if unit >> 8 & 1:
                text = self.units[place] & 0x7FFFFFFF
                found = position + 1 - start, self.substitutes[text : self.substitutes.index(b"\0", text)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)

    def replace(self, data: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Normalised bytes, with the start and end of the source bytes behind each of them."""
        if not self.units:
            places = np.arange(len(data))
            return data, places, places + 1
        out, starts, ends, position = bytearray(), [], [], 0
        while position < len(data):
            found = self.longest_prefix(data, position)
            if found is None:
                lead = data[position]
                length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = length, data[position : position + length]
            length, substitute = found
            out += substitute
            starts += [position] * len(substitute)
            ends += [position + length] * len(substitute)
            position += length
        return bytes(out), np.array(starts, dtype=np.int64), np.array(ends, dtype=np.int64)


class PieceEncoder:
    """Encodes whole texts exactly as the library does.

    No piece may join a space marker to text before it (checked when the model is loaded).
    Merges then never cross from one word to the next, so words can be encoded apart and the
    commonest ones, met first, are remembered.
    """

    def __init__(self, model: PieceModel) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model.proto)
        spec = proto.normalizer_spec
        if not (proto.trainer_spec.byte_fallback and spec.escape_whitespaces) or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must fall back to bytes and put space markers before words")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
        self.characters = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.collapse = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        crossing = any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.by_word = not crossing and self.prefix and not self.collapse and not spec.precompiled_charsmap
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) if p.type == p.NORMAL else 0 for p in proto.pieces])
        self.marked = np.array([p.piece.startswith(SPACE) for p in proto.pieces])
        self.only_markers = np.array([not p.piece.strip(SPACE) for p in proto.pieces])
        self.begin, self.end = (np.array([i], dtype="<u4").tobytes() for i in (self.processor.bos_id(), self.processor.eos_id()))
        self.known: dict[str, bytes] = {}

    def _pack(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, dtype="<u4").tobytes() for ids in self.processor.encode(texts, num_threads=1)]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, without begin and end ids."""
        if not text:
            return b""
        if not self.by_word:
            return self._pack([text])[0]
        # A word is remembered without its first space marker.
        if text[0] != " " and "  " not in text and SPACE not in text:
            words = text.split(" ")
        else:
            words = [s[1:] for s in SEGMENT.findall(SPACE + text.replace(" ", SPACE))]
        parts = list(map(self.known.get, words))
        if None in parts:
            places = [k for k, part in enumerate(parts) if part is None]
            new = self._encode_words(list({words[k]: None for k in places}))
            for k in places:
                parts[k] = new[words[k]]
            if len(self.known) < MAX_CACHED:
                self.known.update(new)
        return b"".join(parts)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Encodes words in one call, as one text, and cuts the ids where each word begins."""
        spaces = [w for w in words if w == "" or w[-1] == SPACE]
        packed = {w: self._spaces(len(w) + 1) for w in spaces}
        words = [w for w in words if w not in packed] if spaces else words
        if words:
            ids = np.array(self.processor.encode(SPACE.join(words)), dtype="<u4")
            begins = self.marked[ids]
            begins[1:] &= ~self.only_markers[ids[:-1]]
            cuts = (4 * np.flatnonzero(begins)).tolist()
            whole = ids.tobytes()
            packed.update(zip(words, map(whole.__getitem__, map(slice, cuts, [*cuts[1:], len(whole)])), strict=True))
        return packed

    def _spaces(self, n: int) -> bytes:
        """Ids of a run of ``n`` space markers; the library takes an empty text for nothing at all."""
        if n == 1:
            return np.array([self.processor.piece_to_id(SPACE)], dtype="<u4").tobytes()
        return self._pack([SPACE * (n - 1)])[0]

    def normalise(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Normalised UTF-8 with space markers, and the source span of each of its bytes."""
        data, starts, ends = self.characters.replace(text.encode())
        raw = np.frombuffer(data, dtype=np.uint8)
        if self.collapse and len(raw):
            space = raw == 0x20
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            if space[-1] and keep.any():
                keep[np.flatnonzero(keep)[-1]] &= bool(~space[np.flatnonzero(keep)[-1]])
            data, raw, starts, ends = raw[keep].tobytes(), raw[keep], starts[keep], ends[keep]
        width = np.where(raw == 0x20, len(SPACE.encode()), 1)
        data, starts, ends = data.replace(b" ", SPACE.encode()), np.repeat(starts, width), np.repeat(ends, width)
        if self.prefix and data:
            extra = np.zeros(len(SPACE.encode()), dtype=np.int64)
            data, starts, ends = SPACE.encode() + data, np.concatenate([extra, starts]), np.concatenate([extra, ends])
        return data, starts, ends

    def spans(self, text: str, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First and last source byte (exclusive) of every piece of ``packed``.

        A byte that the map turned into several pieces belongs to each of them. The space
        that the library adds before the text has an empty span.
        """
        ids = np.frombuffer(packed, dtype="<u4")
        if not len(ids):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        _, starts, ends = self.normalise(text)
        last = np.cumsum(self.lengths[ids])
        return starts[last - self.lengths[ids]], ends[last - 1]

    def decode(self, packed: Iterable[bytes]) -> list[str]:
        """The library's text for each sequence of packed ids."""
        return self.processor.decode([np.frombuffer(p, dtype="<u4").tolist() for p in packed], num_threads=1)
