"""Token ids of documents in binary shards, with constant-time access by document key.

A shard holds a range of document keys in ascending order::

    ids       raw little-endian unsigned ids, document after document
    keys      int64 for each document
    ends      int64 for each document: ids of the shard up to its end
    pilots    uint32 for each bucket of the perfect hash
    slots     uint32 fingerprint, uint32 document number for each distinct key
    footer    JSON with the counts, then its length as uint32

The hash function sends every distinct key of the shard to a slot of its own, without
gaps. The fingerprint there tells keys that the shard does not hold.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidscope.llm.text import WORD_CACHES, mix, slices, texts

# A worker keeps the ids of this many different words before it starts over.
CACHED_WORDS = 1_000_000
CACHED_LETTERS = 16_000_000

KEYS_PER_BUCKET = 4

# How a byte-level vocabulary writes a space.
SPACE = "Ġ"

MANIFEST = "shard string, first_key long, last_key long, n_docs long, n_tokens long"
ENCODED = "doc_id long, position long, start long, n_tokens long, ids binary"

# A space between two white-space characters: there, cutting at spaces could split a
# run of white space that the vocabulary has as one token.
_SPACE_IN_RUN = re.compile(r" (?<=\s )\s")


class TextEncoder:
    """Ids of whole texts under a byte-level vocabulary, as packed bytes.

    Such a vocabulary splits text before each space that follows a word, and encodes
    the pieces on their own. The encoder does the same and remembers the pieces' ids.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.pieces: dict[str, bytes] = {}
        self.letters = 0
        WORD_CACHES.append(self.pieces)
        vocabulary = self.tokenizer.get_vocab()
        self.starts_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_with_space[[number for piece, number in vocabulary.items() if piece.startswith(SPACE)]] = True

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of each word with the space before it.

        The words are encoded as one text. In its ids, a word starts where a piece starts
        with a space. Words with white space at the start would join the run before them
        and are encoded alone.
        """
        apart = [word for word in words if not word or word[0].isspace()]
        self.pieces.update(zip(apart, self._pack([" " + word for word in apart]), strict=True))
        joined = [word for word in words if word and not word[0].isspace()]
        if joined:
            (packed,) = self._pack([" " + " ".join(joined)])
            width = self.kind.itemsize
            starts = width * np.flatnonzero(self.starts_with_space[np.frombuffer(packed, self.kind)])
            ends = [*starts[1:].tolist(), len(packed)]
            self.pieces.update((word, packed[start:end]) for word, start, end in zip(joined, starts.tolist(), ends, strict=True))

    def _pack(self, pieces: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(encoding.ids, self.kind).tobytes() for encoding in encodings]

    def encode(self, batch: list[str]) -> list[bytes]:
        split = [None if _SPACE_IN_RUN.search(text) else text.split(" ") for text in batch]
        if len(self.pieces) > CACHED_WORDS or self.letters > CACHED_LETTERS:
            self.pieces.clear()
        if not self.pieces:
            self.letters = 0
        new = list(set().union(*(words[1:] for words in split if words)).difference(self.pieces))
        self.letters += sum(map(len, new))
        self._learn(new)
        heads = iter(self._pack([text if words is None else words[0] for text, words in zip(batch, split, strict=True)]))
        ids_of = self.pieces.__getitem__
        return [next(heads) + b"".join(map(ids_of, words[1:] if words else ())) for words in split]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, which it keeps between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def _scrambled(keys: np.ndarray, seed: int) -> np.ndarray:
    return mix(mix(keys.view(np.uint64), np.uint64(seed)), np.uint64(0x5851F42D4C957F2D))


def _places(base: np.ndarray, pilots: np.ndarray, count: int) -> np.ndarray:
    """The slot of each key under a pilot. Every pilot deals the keys anew."""
    with np.errstate(over="ignore"):
        turned = base ^ ((pilots.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    return (mix(mix(turned, np.uint64(count)), np.uint64(1)) % np.uint64(count)).astype(np.int64)


def build_perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pilot of each bucket, slot of each key) for distinct int64 ``keys``.

    Keys fall into buckets; for each bucket, largest first, the smallest pilot is taken
    that sends its keys to free slots.
    """
    count = len(keys)
    buckets = (_scrambled(keys, 0) % np.uint64(count // KEYS_PER_BUCKET + 1)).astype(np.int64)
    base = _scrambled(keys, 1)
    sizes = np.bincount(buckets, minlength=count // KEYS_PER_BUCKET + 1)
    members = np.split(np.argsort(buckets, kind="stable"), np.cumsum(sizes)[:-1])
    pilots = np.zeros(len(sizes), np.uint32)
    slots = np.zeros(count, np.int64)
    taken = np.zeros(count, bool)
    for bucket in np.argsort(-sizes, kind="stable"):
        own = members[bucket]
        if len(own) == 0:
            break
        # The last keys have few free slots left and need many tries.
        pilot, tries = 0, 32 if len(own) > 1 else 512
        while True:
            places = _places(base[own, None], np.arange(pilot, pilot + tries), count)
            free = ~taken[places].any(axis=0)
            if len(own) > 1:
                ordered = np.sort(places, axis=0)
                free &= (ordered[1:] != ordered[:-1]).all(axis=0)
            if free.any():
                break
            pilot += tries
        chosen = int(np.argmax(free))
        pilots[bucket] = pilot + chosen
        slots[own] = places[:, chosen]
        taken[places[:, chosen]] = True
    return pilots, slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_scrambled(keys, 2) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """Reads one shard; ``find`` costs the same however many documents it holds."""

    def __init__(self, files: pa.fs.FileSystem, path: str) -> None:
        self.file = files.open_input_file(path)
        size = self.file.size()
        (length,) = struct.unpack("<I", self.file.read_at(4, size - 4))
        self.counts = json.loads(self.file.read_at(length, size - 4 - length))
        self.kind = np.dtype(self.counts["kind"])
        docs, buckets, distinct = (self.counts[name] for name in ("docs", "buckets", "distinct"))
        at = self.counts["tokens"] * self.kind.itemsize
        self.keys = self._array(at, docs, "<i8")
        self.ends = self._array(at + 8 * docs, docs, "<i8")
        self.pilots = self._array(at + 16 * docs, buckets, "<u4")
        self.slots = self._array(at + 16 * docs + 4 * buckets, 2 * distinct, "<u4").reshape(-1, 2)

    def _array(self, at: int, count: int, kind: str) -> np.ndarray:
        return np.frombuffer(self.file.read_at(count * np.dtype(kind).itemsize, at), kind)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of the first document of each key in this shard, or -1."""
        if len(self.slots) == 0:
            return np.full(len(keys), -1)
        buckets = (_scrambled(keys, 0) % np.uint64(len(self.pilots))).astype(np.int64)
        fingerprints, documents = self.slots[_places(_scrambled(keys, 1), self.pilots[buckets], len(self.slots))].T
        return np.where(fingerprints == _fingerprints(keys), documents.astype(np.int64), -1)

    def ids(self, document: int) -> np.ndarray:
        start = int(self.ends[document - 1]) if document else 0
        count = int(self.ends[document]) - start
        return np.frombuffer(self.file.read_at(count * self.kind.itemsize, start * self.kind.itemsize), self.kind)

    def documents_of(self, key: int) -> list[np.ndarray]:
        """The ids of every document stored under ``key``; none if the shard lacks it."""
        found = []
        document = int(self.find(np.array([key], np.int64))[0])
        while 0 <= document < len(self.keys) and self.keys[document] == key:
            found.append(self.ids(document))
            document += 1
        return found


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Writes the task's documents, which come sorted by key, as one shard.

    The file gets its lasting name only when it is complete. Each attempt writes a file
    of its own, and the manifest lists the one whose task succeeded.
    """
    files, root = pa.fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.shard"
    own = encoder(tokenizer)
    end = np.array([end_id], own.kind).tobytes()
    keys: list[int | None] = []
    lengths: list[int] = []
    out = None
    for batch in slices(batches, own.pieces):
        if out is None:
            out = files.open_output_stream(f"{root}/_{name}")
        encoded = own.encode(texts(batch.column("text")))
        out.write(b"".join(ids + end for ids in encoded))
        keys += batch.column("doc_id").to_pylist()
        lengths += [len(ids) // own.kind.itemsize + 1 for ids in encoded]
    if out is None:
        return
    without_key = sum(key is None for key in keys)
    numbers = np.array([0] * without_key + keys[without_key:], "<i8")
    distinct, first = np.unique(numbers[without_key:], return_index=True)
    pilots, slots = build_perfect_hash(distinct) if len(distinct) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
    table = np.zeros((len(distinct), 2), "<u4")
    table[slots] = np.column_stack([_fingerprints(distinct), first + without_key])
    for part in (numbers, np.cumsum(lengths).astype("<i8"), pilots.astype("<u4"), table):
        out.write(part.tobytes())
    counts = {"docs": len(keys), "tokens": sum(lengths), "without_key": without_key, "buckets": len(pilots), "distinct": len(distinct)}
    footer = json.dumps(counts | {"kind": own.kind.str}).encode()
    out.write(footer + struct.pack("<I", len(footer)))
    out.close()
    files.move(f"{root}/_{name}", f"{root}/{name}")
    bounds = [None, None] if len(distinct) == 0 else [int(distinct[0]), int(distinct[-1])]
    columns = [[name], *([bound] for bound in bounds), [len(keys)], [sum(lengths)]]
    kinds = [pa.string(), *[pa.int64()] * 4]
    yield pa.record_batch(
        [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)],
        ["shard", "first_key", "last_key", "n_docs", "n_tokens"],
    )


def write_token_store(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encodes every whole text and stores the ids under ``folder``, in key order.

    ``folder`` is a new folder that all executors share; ``tokenizer`` is the file of a
    byte-level vocabulary at the same path on every machine. Each document ends with
    ``end_id``. A null text is empty. Documents without a key come first and have no
    index entry; documents that share a key are stored one after the other. Only
    ``doc_id`` and ``text`` are read. An empty table gives an empty store.
    """
    spark = documents.sparkSession
    uri = folder if re.match(r"\w+:/", folder) else f"file://{folder}"
    files, root = pa.fs.FileSystem.from_uri(uri)
    files.create_dir(root)
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        # The length splits a key that very many documents share.
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), F.length("text"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.length("text"), "text")
        .mapInArrow(partial(_write_shard, folder=uri, tokenizer=tokenizer, end_id=end_id), MANIFEST)
        .write.parquet(f"{folder}/manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> list[dict]:
    """The shards in key order, each with the number of ids and documents before it.

    There is one row for each shard, not for each document.
    """
    rows = [row.asDict() for row in spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").collect()]
    lowest = -(2**63) - 1
    rows.sort(key=lambda row: [lowest if row[name] is None else row[name] for name in ("first_key", "last_key")])
    start = position = 0
    for row in rows:
        row |= {"start": start, "position": position}
        start, position = start + row["n_tokens"], position + row["n_docs"]
    return rows


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = pa.fs.FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_pylist():
            shard = Shard(files, f"{root}/{row['shard']}")
            without_key = shard.counts["without_key"]
            keyed = shard.keys[without_key:]
            repeats = np.arange(len(keyed)) - np.searchsorted(keyed, keyed)
            numbers = np.concatenate([np.arange(without_key), shard.find(keyed) + repeats])
            for first in range(0, len(numbers), 64):
                part = numbers[first : first + 64]
                ids = [shard.ids(int(number)) for number in part]
                lengths = np.array([len(own) for own in ids])
                yield pa.record_batch(
                    [
                        pa.array([None if number < without_key else int(shard.keys[number]) for number in part], pa.int64()),
                        pa.array(row["position"] + part, pa.int64()),
                        pa.array(row["start"] + shard.ends[part] - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([own.astype("<u4").tobytes() for own in ids], pa.binary()),
                    ],
                    ["doc_id", "position", "start", "n_tokens", "ids"],
                )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, position, start, n_tokens, ids)`` of every stored document.

    ``position`` and ``start`` count the documents and ids before it in the whole
    store; ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    Every document is looked up through the shard's index.
    """
    uri = folder if re.match(r"\w+:/", folder) else f"file://{folder}"
    shards = read_manifest(spark, folder)
    rows = spark.createDataFrame([(row["shard"], row["start"], row["position"]) for row in shards], "shard string, start long, position long")
    return rows.repartition(max(1, len(shards))).mapInArrow(partial(_read_shards, folder=uri), ENCODED)


def look_up(spark: SparkSession, folder: str, keys: list[int]) -> dict[int, list[np.ndarray]]:
    """The ids of the documents stored under each of a few ``keys``."""
    files, root = pa.fs.FileSystem.from_uri(folder if re.match(r"\w+:/", folder) else f"file://{folder}")
    found: dict[int, list[np.ndarray]] = {key: [] for key in keys}
    for row in read_manifest(spark, folder):
        wanted = [key for key in keys if row["first_key"] is not None and row["first_key"] <= key <= row["last_key"]]
        if wanted:
            shard = Shard(files, f"{root}/{row['shard']}")
            for key in wanted:
                found[key] += shard.documents_of(key)
    return found
