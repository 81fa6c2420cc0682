"""Token ids in flat binary files.

A shard is a pair of files: ``<shard>.bin`` holds the ids of its documents one
after the other as little-endian unsigned integers, ``<shard>.idx`` the 64-bit
offsets at which documents begin and the end of the last one.  Both can be
mapped into memory.  A table of shards says how many documents and ids lie
before each, so any document of the corpus is found by its number.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.texts import CODES, STEP, mix, slices, utf8
from saldo.operators.storage import Warehouse

# Pieces of text whose ids a worker remembers.
REMEMBERED = 3_000_000
SHARD_BYTES = 32 << 20


def among(*ranges: tuple[int, int]) -> np.ndarray:
    """For each byte whether it lies in one of the ranges."""
    return np.array([any(lo <= byte <= hi for lo, hi in ranges) for byte in range(256)])


LETTER, STOP = among((65, 90), (97, 122)), among((44, 44), (46, 46))
PRINTED = among((33, 126))
# First bytes of characters that are not white space; others may be.
SOLID = among((33, 126), (0xC3, 0xE0), (0xE4, 0xF4))
BLANK = ~(SOLID | among((0x80, 0xBF)))


def piece_starts(flat: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where texts can be cut without a change of their ids.

    A byte-level tokenizer splits texts into words before it merges bytes: always
    before a space that a word follows, between a letter and a full stop or comma,
    before a line feed that ends a printed line, and after it if text follows.
    Longer white space stays with what is before it, except for that last space.
    """
    last, first = begins[1:][np.diff(begins) > 0] - 1, begins[:-1][np.diff(begins) > 0]
    after, before = np.append(flat[1:], 0), np.append(np.uint8(0), flat[:-1])
    after[last], before[first] = 0, 0
    line_end = (flat == 10) & PRINTED[before]
    cut = (flat == 32) & SOLID[after] | LETTER[before] & STOP[flat] | line_end
    cut[1:] |= line_end[:-1] & SOLID[flat[1:]]
    cut[first] = True
    return np.flatnonzero(cut)


class Encoder:
    """A byte-level BPE tokenizer that encodes each different piece of text once.

    Pieces are told apart by a 64-bit hash.  The ids of all known pieces lie in one
    array, from which those of a text are gathered.
    """

    def __init__(self, path: str, end: int, dtype: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end, self.dtype = end, dtype
        (self.line_feed,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        # Known hashes in order, and where the ids of each begin and end.
        self.hashes, self.begins, self.ends = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.filled = np.empty(1 << 16, self.dtype), 0

    def learn(self, hashes: np.ndarray, pieces: list[bytes], plain: np.ndarray) -> None:
        """Add new pieces, whose hashes are in order.  ``plain`` ones have no white
        space but a first space, so a line feed after each keeps them apart."""
        ids, sizes = [np.empty(0, self.dtype)], np.zeros(len(pieces), np.int64)
        alone, together = np.flatnonzero(~plain), np.flatnonzero(plain)
        order = np.concatenate([together, alone])
        runs = [together[lo : lo + 1000] for lo in range(0, len(together), 1000)]
        joined = [b"\n".join([*[pieces[i] for i in run], b""]).decode() for run in runs]
        for run, text in zip(runs, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            made = np.array(text.ids)
            feeds = np.flatnonzero(made == self.line_feed)
            sizes[run] = np.diff(feeds, prepend=-1) - 1
            ids.append(np.delete(made, feeds).astype(self.dtype))
        made = self.tokenizer.encode_batch_fast([pieces[i].decode() for i in alone], add_special_tokens=False)
        sizes[alone] = [len(m.ids) for m in made]
        ids.append(np.array([x for m in made for x in m.ids], self.dtype))

        new = np.concatenate(ids)
        self.ids = room(self.ids, self.filled + len(new))
        self.ids[self.filled : self.filled + len(new)] = new
        ends = np.zeros(len(pieces), np.int64)
        ends[order] = self.filled + np.cumsum(sizes[order])
        self.filled += len(new)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begins, self.ends = (np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.begins, ends - sizes), (self.ends, ends)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id, and their numbers."""
        flat, begins = utf8(texts)
        starts = piece_starts(flat, begins)
        hashes, first, piece = np.unique(hash_pieces(flat, starts), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            data, lo, hi = flat.tobytes(), starts[first[new]], np.append(starts[1:], len(flat))[first[new]]
            blank = np.append(0, np.cumsum(BLANK[flat]))
            plain = (blank[hi] - blank[lo] == (flat[lo] == 32)) & ((hi - lo > 1) | (flat[lo] != 32))
            self.learn(hashes[new], [data[a:b] for a, b in zip(lo.tolist(), hi.tolist())], plain)
        at = np.searchsorted(self.hashes, hashes)
        lo, sizes = self.begins[at][piece], (self.ends - self.begins)[at][piece]
        total = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(total[-1]) + np.repeat(lo - total[:-1], sizes)]
        ends = total[np.searchsorted(starts, begins[1:])]
        return np.insert(ids, ends, self.end), np.diff(ends, prepend=0) + 1


def room(values: np.ndarray, size: int) -> np.ndarray:
    """``values``, made longer if ``size`` asks for it."""
    return values if size <= len(values) else np.concatenate([values, np.empty(max(size, 2 * len(values)) - len(values), values.dtype)])


def hash_pieces(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece of the bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(flat))
    powers = np.full(lengths.max(), STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mix(np.add.reduceat(CODES[flat] * powers[np.arange(len(flat)) - np.repeat(starts, lengths)], starts))


@lru_cache(maxsize=1)
def encoder(path: str, end: int, dtype: str) -> Encoder:
    return Encoder(path, end, dtype)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_tokens(docs: DataFrame, tokenizer: str, end: int, folder: str, dtype: str = "<u2") -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write the ids below ``folder``,
    a shared folder, in ascending order of ``doc_id``, NULL first.

    Returns the table of shards: ``shard`` (file name without ending),
    ``first_doc``, ``first_token`` (documents and ids in all shards before it),
    ``n_docs``, ``n_tokens`` and the shard's ``doc_ids``.  Every text ends with
    ``end``; NULL and empty texts have only that.  Rows with equal ``doc_id`` are
    documents of their own, ordered by text.  Without rows there is no shard.
    A task that is run again writes new files; the table names those that count.
    Ids above 65,535 need ``dtype`` ``<u4`` and are refused without it.
    """
    store = Warehouse(docs.sparkSession, folder)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id"), F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(f"{folder}/shards")
        system.create_dir(path)
        encode = encoder(tokenizer, end, dtype).encode
        width = np.dtype(dtype).itemsize
        data, ids, offsets, name, part = None, [], [0], "", 0

        def close() -> pa.RecordBatch:
            data.close()
            with system.open_output_stream(f"{path}/{name}.idx") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            row = {"name": [name], "n_docs": [len(ids)], "n_tokens": [offsets[-1]], "doc_ids": [pa.array(ids, id_kind).to_pylist()]}
            return pa.RecordBatch.from_pydict({"part": [part], **row}, schema=out)

        id_kind = out = None
        for batch in batches:
            id_kind = batch.schema.field("doc_id").type
            out = pa.schema([("part", pa.int64()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(id_kind))])
            for piece in slices(batch, "text"):
                if data is None:
                    name, ids, offsets = uuid.uuid4().hex, [], [0]
                    data = system.open_output_stream(f"{path}/{name}.bin")
                tokens, sizes = encode(piece.column("text"))
                data.write(tokens.tobytes())
                ids += piece.column("doc_id").to_pylist()
                offsets += (offsets[-1] + np.cumsum(sizes)).tolist()
                if offsets[-1] * width > SHARD_BYTES:
                    yield close()
                    data, part = None, part + 1
        if data is not None:
            yield close()

    schema = f"part long, name string, n_docs long, n_tokens long, doc_ids array<{id_type}>"
    written = store.stage(ordered.mapInArrow(write, schema).withColumn("partition", F.spark_partition_id()), "written")
    before = Window.orderBy("partition", "part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written.select(
        "name",
        F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("first_doc"),
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"),
    )
    return written.drop("partition", "part").join(bases, "name").withColumnRenamed("name", "shard")


def map_file(system: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's numbers: mapped into memory where it is local, else read."""
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with system.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_tokens(shards: DataFrame, folder: str, dtype: str = "<u2") -> DataFrame:
    """Read the files back: per document ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``, the checksum of its
    ids as 32-bit integers."""
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(f"{folder}/shards")
        for batch in batches:
            for at, shard in enumerate(batch.column("shard").to_pylist()):
                tokens = map_file(system, f"{path}/{shard}.bin", dtype)
                offsets = map_file(system, f"{path}/{shard}.idx", "<u8").astype(np.int64)
                sums = [zlib.crc32(tokens[lo:hi].astype("<u4")) for lo, hi in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_ids").slice(at, 1).flatten(),
                        pa.array(offsets[:-1] + batch.column("first_token")[at].as_py()),
                        pa.array(np.diff(offsets)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = shards.select("shard", "first_token", "doc_ids").repartition("shard")
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
