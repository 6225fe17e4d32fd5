"""Token ids of documents in compact binary files with access to single documents.

A file holds documents in ascending order of id.  Every document's ids are
compressed by themselves with a zstandard dictionary that all files share, so
a short document can be read without its neighbours and still compresses well.
The dictionary lies beside the files, in the folder ``_dictionary``.

Layout, little-endian: the 8 bytes ``TOKENS1\\n``; the dictionary's SHA-256;
counts of documents and of token ids as two 64-bit integers; per document its
id (64 bits), the end of its data (64 bits, from the end of this index) and
its number of ids (64 bits); then the compressed documents.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waveshape.llm.storage import write_binary_files
from waveshape.llm.words import mix, text_buffer, text_slices

MAGIC = b"TOKENS1\n"
_HEAD = "<8s32sqq"
_HEAD_SIZE = struct.calcsize(_HEAD)
#: Compressed bytes after which a file is closed.
FILE_BYTES = 8 << 20
#: Bytes of remembered text units and their ids, beyond which a task starts anew.
REMEMBERED_BYTES = 24 << 20
#: Folder of the shared dictionary, which readers of the data files skip.
DICTIONARY = "_dictionary"
#: Bytes of text that are encoded at once.
SLICE_BYTES = 1 << 20

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_SIGN = ~_SPACE & ~_ALNUM & (np.arange(256) < 128)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_BASE = 0x9E3779B97F4A7C15


class UnitEncoder:
    """Encodes many texts with a tokenizers file, each distinct unit of text once.

    Byte-level pre-tokenisation always begins a new piece where white space
    follows something else, and where an ASCII sign follows an ASCII letter or
    digit.  Texts are cut there, and repeated units take their ids from memory.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.forget()
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        """Powers of the hash base and of its inverse, for texts of ``size`` bytes."""
        for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def forget(self) -> None:
        """Drops the ids of all units met so far."""
        self.keys = np.empty(0, np.uint64)
        self.places = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def _cuts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        before, here = data[:-1], data[1:]
        cut = np.zeros(len(data), bool)
        cut[1:] = (_SPACE[here] & ~_SPACE[before]) | (_SIGN[here] & _ALNUM[before])
        # some characters beyond ASCII are white space too: never cut behind one that might be
        lead = np.zeros(len(data) + 3, bool)
        lead[2:-1] |= data == 0xC2
        lead[3:] |= (data >= 0xE1) & (data <= 0xE3)
        cut &= ~lead[: len(data)]
        cut[starts[:-1][np.diff(starts) > 0]] = True
        return np.flatnonzero(cut)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids begin."""
        data, starts = text_buffer(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(starts), np.int64)
        cuts = np.append(self._cuts(data, starts), len(data))
        if len(self.powers) < len(data):
            self._grow(max(len(data), SLICE_BYTES))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * self.powers[: len(data)], out=sums[1:])
        keys = mix((sums[cuts[1:]] - sums[cuts[:-1]]) * self.inverse[cuts[:-1]])
        distinct, first, unit = np.unique(keys, return_index=True, return_inverse=True)
        self._learn(distinct, first, data, cuts)
        place = self.places[np.searchsorted(self.keys, distinct)][unit]
        counts = self.bounds[place + 1] - self.bounds[place]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.bounds[place] - ends + counts, counts) + np.arange(ends[-1])]
        return ids, np.concatenate(([0], ends))[np.searchsorted(cuts[:-1], starts)]

    def _learn(self, keys: np.ndarray, first: np.ndarray, data: np.ndarray, cuts: np.ndarray) -> None:
        if self.keys.nbytes + self.places.nbytes + self.ids.nbytes + self.bounds.nbytes > REMEMBERED_BYTES:
            self.forget()
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        fresh = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if not fresh.any():
            return
        units = first[fresh]
        sizes, flat = [], []
        for at in range(0, len(units), 8192):  # encodings are large while they last
            some = units[at : at + 8192]
            texts = [data[a:b].tobytes().decode() for a, b in zip(cuts[some].tolist(), cuts[some + 1].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            flat.append(np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes[-1].sum())))
        sizes, flat = np.concatenate(sizes), np.concatenate(flat)
        places = len(self.bounds) - 1 + np.arange(len(sizes))
        self.ids = np.concatenate((self.ids, flat))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(sizes)))
        keys = np.concatenate((self.keys, keys[fresh]))
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], np.concatenate((self.places, places))[order]


_encoders: dict[str, UnitEncoder] = {}


def encoder(definition: str) -> UnitEncoder:
    """The encoder of a tokenizers JSON definition, kept while the worker process lives."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = UnitEncoder(definition)
    return _encoders[key]


def spread_slices(ids: np.ndarray, slices: int = 16, size: int = 256) -> np.ndarray:
    """Slices from all over a document's ids, one at a hashed position in each of ``slices`` equal stretches; short ones whole."""
    if len(ids) <= slices * size:
        return ids
    edges = np.linspace(0, len(ids), slices + 1).astype(np.int64)
    room = (np.diff(edges) - size + 1).astype(np.uint64)
    chance = mix(np.arange(slices, dtype=np.uint64) + np.uint64(zlib.crc32(ids.tobytes()) * slices))
    starts = edges[:-1] + (chance % room).astype(np.int64)
    return ids[(starts[:, None] + np.arange(size)).ravel()]


def train_dictionary(documents: DataFrame, definition: str, sample: int = 1000, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary for serialised ids, from up to 4,096 ids all over each of about ``sample`` documents.

    The sample bounds the training alone; every document is written whole.
    """
    count = documents.count()
    threshold = 1_000_003 * min(1.0, sample / max(1, count))
    picked = documents.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < threshold).select("text")

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder(definition).encode(part.column("text"))
                rows = [spread_slices(ids[a:b]).astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["ids"])

    rows = sorted(bytes(row.ids) for row in picked.mapInArrow(serialise, "ids binary").collect() if row.ids)
    try:
        return zstandard.train_dictionary(size, rows).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the ids themselves serve as the dictionary
        return b"".join(rows)[:size]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


@dataclass
class _Shard:
    """Documents gathered for one file."""

    dictionary: bytes
    index: list[tuple[int, int, int]]
    frames: list[bytes]
    size: int = 0

    def add(self, doc_id: int, frame: bytes, n: int) -> None:
        self.size += len(frame)
        self.frames.append(frame)
        self.index.append((doc_id, self.size, n))

    def content(self) -> bytes:
        index = np.array(self.index, "<i8")
        head = struct.pack(_HEAD, MAGIC, hashlib.sha256(self.dictionary).digest(), len(index), int(index[:, 2].sum()))
        return b"".join((head, index.tobytes(), *self.frames))


def write_token_files(
    documents: DataFrame, path: str, definition: str, dictionary: bytes, end_id: int | None = 0,
) -> None:
    """Encode whole texts and write their ids in ascending order of ``id``.

    ``documents`` has ``id`` and ``text``; a null text is empty, and rows without an
    id are left out.  ``definition`` is the content of a tokenizers JSON file.
    ``end_id`` follows each document's ids.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        end = np.array([] if end_id is None else [end_id], "<u4")
        shard = _Shard(dictionary, [], [])
        closed = lambda: pa.RecordBatch.from_arrays([pa.array([shard.content()], pa.binary())], ["content"])
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder(definition).encode(part.column("text"))
                for k, doc_id in enumerate(part.column("id").to_pylist()):
                    own = np.concatenate((ids[bounds[k] : bounds[k + 1]], end)).astype("<u4")
                    shard.add(doc_id, packer.compress(own.tobytes()), len(own))
                    if shard.size >= FILE_BYTES:
                        yield closed()
                        shard = _Shard(dictionary, [], [])
        encoder(definition).forget()  # the worker process lives on after its task
        pa.default_memory_pool().release_unused()
        if shard.frames:
            yield closed()

    spark = documents.sparkSession
    write_binary_files(spark.createDataFrame([(bytearray(dictionary),)], "content binary"), "content", f"{path}/{DICTIONARY}")
    ordered = documents.where("id is not null").repartitionByRange("id").sortWithinPartitions("id")
    write_binary_files(ordered.mapInArrow(pack, "content binary"), "content", path, append=True)


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    """The dictionary of the token files in a folder."""
    return bytes(spark.read.format("binaryFile").load(f"{path}/{DICTIONARY}").select("content").where("length(content) > 0").first()[0])[:-1]


def read_document(content: bytes, dictionary: bytes, doc_id: int) -> np.ndarray | None:
    """The ids of one document of a file, without reading the others; null if it has none."""
    index, data = _index(content, dictionary)
    k = int(np.searchsorted(index[:, 0], doc_id))
    if k == len(index) or index[k, 0] != doc_id:
        return None
    return next(_documents(index[k : k + 1], data, dictionary, int(index[k - 1, 1]) if k else 0))


def _index(content: bytes, dictionary: bytes) -> tuple[np.ndarray, memoryview]:
    magic, digest, count, _ = struct.unpack_from(_HEAD, content)
    if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
        raise ValueError("not a token file of this dictionary")
    index = np.frombuffer(content, "<i8", count * 3, _HEAD_SIZE).reshape(-1, 3)
    return index, memoryview(content)[_HEAD_SIZE + index.nbytes :]


def _documents(index: np.ndarray, data: memoryview, dictionary: bytes, start: int = 0) -> Iterator[np.ndarray]:
    unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
    for _, end, _ in index.tolist():
        yield np.frombuffer(unpacker.decompress(data[start:end]), "<u4")
        start = end


def read_token_files(spark: SparkSession, path: str, columns: str, derive: Callable[[np.ndarray], tuple]) -> DataFrame:
    """What ``derive`` makes of each document's ids, with ``doc_id``, ``start`` and ``n_tokens``.

    ``start`` counts the ids of all documents before it, over all files.
    ``columns`` is the schema of the tuple that ``derive`` returns, such as
    ``"ids array<long>"``.
    """
    dictionary = read_dictionary(spark, path)
    files = spark.read.format("binaryFile").load(path)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [struct.unpack(_HEAD + "q", head) for head in batch.column("head").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([f[3] for f in found], pa.int64()), pa.array([f[4] for f in found], pa.int64())], ["path", "n", "first_id"]
            )

    heads = files.select("path", F.substring("content", 1, _HEAD_SIZE + 8).alias("head")).mapInArrow(totals, "path string, n long, first_id long")
    # A row per file.  Numbers in file names grow longer, so of files with one first id the shorter name comes first.
    before = Window.orderBy("first_id", F.length("path"), "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = heads.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    schema = f"path string, doc_id long, place long, n_tokens long, {columns}"

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                index, data = _index(content.as_py(), dictionary)
                places = np.cumsum(index[:, 2]) - index[:, 2]
                documents = _documents(index, data, dictionary)
                for at in range(0, len(index), 256):
                    part = index[at : at + 256]
                    made = zip(*(derive(next(documents)) for _ in range(len(part))))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(part)), pa.array(part[:, 0]), pa.array(places[at : at + 256]), pa.array(part[:, 2]),
                         *map(pa.array, made)],
                        [field.split()[0] for field in schema.split(", ")],
                    )

    read = files.select("path", "content").mapInArrow(unpack, schema).join(offsets, "path")
    derived = [c for c in read.columns if c not in ("path", "doc_id", "place", "n_tokens", "offset")]
    return read.select("doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", *derived)


def crc32_of_ids(ids: np.ndarray) -> tuple[int]:
    """The CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)
