"""SentencePiece token ids that remember where in the text they came from.

Token ids are those of the sentencepiece library. It segments a normalised text, so its
pieces alone do not say which bytes of the original they stand for. Here the
normalisation is repeated with the model's own compiled character map, always
taking the longest entry that fits, and notes for every normalised byte the span
of the text it came from. The pieces cover the normalised bytes one after another, so their
lengths lead each piece back to its original bytes. A piece sequence of any
other length than the normalised text stops the job.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as protocol

from tessera.llm.tables import read

MODEL_FILE = "piece_bpe_32k.model"

#: A longer text is encoded in slices of about this many characters, where the model allows it.
SLICE_CHARS = 1 << 18

SPACE, MARK = 0x20, "▁".encode()
ENCODED = "ids binary, starts binary, ends binary"


class CharacterMap:
    """A model's compiled character map: a double-array trie of UTF-8 keys and their replacements.

    The map is a 4-byte size, the trie's 32-bit units, and the replacements, each ended by a
    zero byte. A unit holds the label of the byte leading to it, the offset of its
    children and whether a key ends there; that key's value is the first child.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").astype(np.int64)
        self.texts = np.frombuffer(compiled[4 + size:], np.uint8)
        self.text_ends = np.flatnonzero(self.texts == 0)

    def longest(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length in bytes and value of the longest key at each start; length 0 without one."""
        length, value = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        active, depth = np.arange(len(starts) if len(self.units) else 0), 0
        node = np.full(len(active), self._children(self.units[:1])[0] if len(active) else 0)
        while len(active):
            inside = starts[active] + depth < len(data)
            active, node = active[inside], node[inside]
            label = data[starts[active] + depth].astype(np.int64)
            node = node ^ label
            unit = self.units[node]
            fits = (unit & 0x800000FF) == label
            active, node, unit, depth = active[fits], node[fits], unit[fits], depth + 1
            node = node ^ self._children(unit)
            ends = (unit >> 8 & 1) == 1
            length[active[ends]], value[active[ends]] = depth, self.units[node[ends]] & 0x7FFFFFFF
        return length, value

    @staticmethod
    def _children(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)


class Normaliser:
    """Repeats a model's normalisation and keeps the source span of every resulting byte."""

    def __init__(self, spec: protocol.NormalizerSpec):
        self.spec = spec
        self.map = CharacterMap(spec.precompiled_charsmap)

    def __call__(self, text: bytes, prefix_from: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(normalised bytes, first source byte of each, byte after its last one).

        The space put before the text, if the model wants one, comes from the
        ``prefix_from`` bytes before it.
        """
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        ends = np.r_[starts[1:], len(data)].astype(np.int64)
        length, value = self.map.longest(data, starts)
        covered, inside = 0, np.ones(len(starts), bool)
        for i in np.flatnonzero(length > ends - starts):  # keys of several characters
            if starts[i] >= covered:
                covered = starts[i] + length[i]
                inside[i + 1:np.searchsorted(starts, covered)] = False
        starts, ends, length, value = starts[inside], ends[inside], length[inside], value[inside]
        mapped = length > 0
        ends = np.where(mapped, starts + length, ends)
        source, size = starts.copy(), ends - starts
        source[mapped] = value[mapped] + len(data)
        size[mapped] = self.map.text_ends[np.searchsorted(self.map.text_ends, value[mapped])] - value[mapped]
        at = np.repeat(source - np.cumsum(size) + size, size) + np.arange(size.sum())
        out = np.concatenate([data, self.map.texts])[at]
        first, last = np.repeat(starts, size), np.repeat(ends, size)
        if self.spec.remove_extra_whitespaces:
            space = out == SPACE
            kept = ~space | np.r_[False, ~space[:-1]]
            if len(kept) and space[kept][-1:].any():
                kept[np.flatnonzero(kept)[-1]] = False
            out, first, last = out[kept], first[kept], last[kept]
        if self.spec.add_dummy_prefix and len(out):
            out, first, last = np.r_[np.uint8(SPACE), out], np.r_[-prefix_from, first], np.r_[0, last]
        if self.spec.escape_whitespaces:
            times = np.where(out == SPACE, len(MARK), 1)
            place = np.repeat(np.cumsum(times) - times, times)
            marks = np.frombuffer(MARK, np.uint8)[np.minimum(np.arange(len(place)) - place, len(MARK) - 1)]
            out, first, last = np.repeat(out, times), np.repeat(first, times), np.repeat(last, times)
            out = np.where(out == SPACE, marks, out)
        return out, first, last


class PieceEncoder:
    """Encodes texts with a serialised model; ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        proto = protocol.ModelProto.FromString(model)
        kinds, pieces = np.array([p.type for p in proto.pieces]), [p.piece for p in proto.pieces]
        if proto.trainer_spec.treat_whitespace_as_suffix or (kinds == protocol.ModelProto.SentencePiece.USER_DEFINED).any():
            raise ValueError("models with spaces as suffixes or with user-defined pieces are not supported")
        self.sizes = np.array([len(p.encode()) for p in pieces])
        self.sizes[kinds == protocol.ModelProto.SentencePiece.BYTE] = 1
        self.sizes[kinds == protocol.ModelProto.SentencePiece.CONTROL] = 0
        self.unknown = int(np.flatnonzero(kinds == protocol.ModelProto.SentencePiece.UNKNOWN)[0])
        self.normalise = Normaliser(proto.normalizer_spec)
        spec, mark = proto.normalizer_spec, MARK.decode()
        # No piece reaches over the start of a word, and a slice starts with the same mark as a word.
        self.sliced = (not spec.precompiled_charsmap and spec.add_dummy_prefix and spec.escape_whitespaces
                       and not spec.remove_extra_whitespaces and not any(mark in p.lstrip(mark) for p in pieces))

    def slices(self, text: str, limit: int = SLICE_CHARS) -> list[str]:
        """Cut a text at single spaces, which are left out: each later slice's leading mark stands for one."""
        found, first = [], 0
        while self.sliced and len(text) - first > limit:
            cut = text.find(" ", first + limit)
            while 0 < cut and (text[cut - 1] in " ▁" or text[cut + 1:cut + 2] in ("", " ", "▁")):
                cut = text.find(" ", cut + 1)
            if cut < 0:
                break
            found.append(text[first:cut])
            first = cut + 1
        return [*found, text[first:]]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with the begin and end ids, and the first and the end byte of each in the text."""
        ids, starts, ends, offset = [[self.processor.bos_id()]], [[0]], [[0]], 0
        for number, part in enumerate(self.slices(text)):
            part_ids = np.array(self.processor.encode(part), np.int64)
            sizes = self.sizes[part_ids]
            if (part_ids == self.unknown).any():  # an unknown piece is as long as what it stands for
                sizes = np.array([len(p.encode()) for p in self.processor.encode(part, out_type=str)])
            data = part.encode()
            normal, first, last = self.normalise(data, min(number, 1))
            stops = np.cumsum(sizes)
            if (stops[-1] if len(stops) else 0) != len(normal):
                raise ValueError("the pieces do not cover the normalised text")
            ids.append(part_ids)
            starts.append(first[stops - sizes] + offset)
            ends.append(last[stops - 1] + offset)
            offset += len(data) + 1
        size = offset - 1
        return tuple(np.concatenate([*x, [end]]) for x, end in (
            (ids, self.processor.eos_id()), (starts, size), (ends, size)))


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """A serialised model, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode ``docs(doc_id, text)`` with begin and end ids.

    Returns one row per input row: ``doc_id, ids, starts, ends``. ``ids`` packs
    all ids as little-endian unsigned 32-bit integers. ``starts`` and ``ends`` pack the
    bytes of the text that each id stands for in the same way: none for begin, end and the
    leading space that the model adds. Each byte piece of a character that has no piece of
    its own stands for the whole character. A null text counts as empty, other
    columns are left out, and repeated rows are encoded each time. Where the model's
    pieces end at spaces, a very long text is encoded in slices, with the same result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                packed = [x.astype("<u4").tobytes() for x in pieces.encode(text.as_py() or "")]
                rows.append((doc_id.as_py(), *packed))
                size += len(packed[0])
                if size > 1 << 22:
                    yield _rows(rows, batch.schema.field(0).type)
                    rows, size = [], 0
            yield _rows(rows, batch.schema.field(0).type)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {ENCODED}")


def _rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [id_type, *[pa.binary()] * 3], strict=True)],
        ["doc_id", "ids", "starts", "ends"])


def decoded(ids: Column, model: bytes) -> Column:
    """The text of packed ids, as the library decodes them; null for null."""

    @F.arrow_udf("string")
    def run(packed: pa.Array) -> pa.Array:
        processor = encoder(model).processor
        return pa.array([None if x is None else processor.decode(np.frombuffer(x, "<u4").tolist())
                         for x in packed.to_pylist()], pa.string())

    return run(ids)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document encoded and decoded again: number and digest of its ids, digest of the decoded text."""
    model = read_model()
    encoded = encode(read(spark, folder, "documents"), model)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decoded(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"))
