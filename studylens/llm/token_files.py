"""Token ids in compressed files that can be read document by document.

A file follows the public seekable format of Zstandard: independent frames, then a
table of their sizes and checksums in a frame that ordinary readers skip.  Here each
frame holds one document's ids as little-endian unsigned 32-bit numbers, and another
skippable frame before the table holds the documents' keys.  So a reader finds a
document by its key and decompresses nothing else, while any Zstandard tool can
decompress the whole file.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from studylens.llm.words import LONGEST_KEPT, made_once, share

KEYS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NULL_KEY = -(1 << 63)
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def checksum(data: bytes) -> int:
    """The low half of the XXH64 hash, as the seekable format asks for."""
    return xxh64_intdigest(data) & 0xFFFFFFFF


def write_file(out, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write one frame for each (key, ids); returns the numbers of documents and of ids."""
    keys, table, compress = [], [], zstandard.ZstdCompressor(level=1).compress
    for key, ids in documents:
        frame = compress(ids)
        out.write(frame)
        keys.append(NULL_KEY if key is None else key)
        table.append((len(frame), len(ids), checksum(ids)))
    key_bytes, entries = np.array(keys, "<i8").tobytes(), np.array(table, ENTRY)
    out.write(struct.pack("<II", KEYS_MAGIC, len(key_bytes)) + key_bytes)
    footer = struct.pack("<IBI", len(keys), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    out.write(struct.pack("<II", TABLE_MAGIC, entries.nbytes + len(footer)) + entries.tobytes() + footer)
    return len(keys), int(entries["size"].sum(dtype=np.int64)) // 4


class TokenFile:
    """Random access to a file's documents; opening it reads only the keys and the table."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, 2)
        count, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file")
        self.table = np.frombuffer(self._at(size - 9 - count * ENTRY.itemsize, count * ENTRY.itemsize), ENTRY)
        self.keys = np.frombuffer(self._at(size - 17 - count * (ENTRY.itemsize + 8), count * 8), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.table["compressed"], dtype=np.int64)])

    def _at(self, place: int, size: int) -> bytes:
        self.file.seek(place)
        return self.file.read(size)

    def ids(self, nth: int) -> bytes:
        """The ids of the nth document, checked against its checksum."""
        frame = self._at(int(self.starts[nth]), int(self.table["compressed"][nth]))
        data = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(self.table["size"][nth]))
        if checksum(data) != self.table["checksum"][nth]:
            raise ValueError(f"document {nth} is damaged")
        return data

    def find(self, key: int) -> list[int]:
        """Where a key's documents are."""
        return np.flatnonzero(self.keys == key).tolist()


class Kept(dict):
    """Results of a function by its argument, computed when first asked for; those of long words aren't kept."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str) -> bytes:
        found = self.compute(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space, keeping the ids of words met before.

    The result equals the tokenizer's own for the whole text.  Words of Latin letters
    are split as its rules do, so that "word," and "Word" share the work for "word";
    all others go through the tokenizer as they are.
    """

    SIMPLE = re.compile(r"[!-~À-ɏ]+")
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
    LIMIT = 500_000

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.words, self.parts = Kept(self._word), Kept(self._part)
        special = [re.escape(t["content"]) for t in json.loads(description)["added_tokens"]]
        self.special = re.compile("|".join(special) or "(?!)")
        # Byte-level vocabularies write bytes that don't print as the characters from 256 on.
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.shown = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in kept)}

    def _part(self, part: str) -> bytes:
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(self.shown)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(part)]).tobytes()

    def _word(self, word: str) -> bytes:
        if self.SIMPLE.fullmatch(word) and not self.special.search(word):
            return b"".join([self.parts[part] for part in self.PARTS.findall(word.lower())])
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of the text as little-endian unsigned 32-bit numbers."""
        for kept in (self.words, self.parts):
            if len(kept) > self.LIMIT:
                kept.clear()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, key: str = "doc_id",
                 text: str = "text") -> None:
    """Encode every whole text, add ``end_id`` and write the ids below ``folder`` in ascending order of ``key``.

    ``tokenizer`` is the path of a tokenizer file with byte-level pieces whose rules
    lower-case words and drop white space.  ``folder`` is a new one that all executors
    reach.  It gets a file for each task and, once all are whole, a table ``manifest``
    that names them; files of failed tasks are not in it.  A null text is an empty one;
    null keys come first, and repeated rows are written each time.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = share(docs.sparkSession.sparkContext, file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = made_once(shared, WordEncoder), struct.pack("<I", end_id)
        store, root = fs.FileSystem.from_uri(folder)
        name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
        store.create_dir(root, recursive=True)
        rows = ((None if pd.isna(k) else int(k), encoder.encode(t or "") + end)
                for batch in batches for k, t in zip(batch["key"], batch["text"]))
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            documents, tokens = write_file(out, rows)
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "file": [name], "documents": [documents],
                            "tokens": [tokens]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    rows.mapInPandas(write, "part int, file string, documents long, tokens long").write.parquet(f"{folder}/manifest")


def read_index(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``key``, start, n_tokens and ids_crc32 of every document, from the written files.

    start counts the ids of all documents before it.  Each frame is decompressed and
    held against its checksum; a damaged one raises an error.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").where("documents > 0")
    files = manifest.withColumn("before", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch["file"], batch["before"]):
                with store.open_input_file(f"{root}/{name}") as file:
                    tokens = TokenFile(file)
                    counts = tokens.table["size"].astype(np.int64) // 4
                    keys = pd.array(tokens.keys, "Int64")
                    keys[tokens.keys == NULL_KEY] = pd.NA
                    yield pd.DataFrame({"key": keys, "start": before + np.cumsum(counts) - counts, "n_tokens": counts,
                                        "ids_crc32": [crc32(tokens.ids(i)) for i in range(len(counts))]})

    spread = files.repartition(max(1, manifest.count()))
    return spread.mapInPandas(read, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)
