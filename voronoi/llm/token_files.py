"""Token ids in Arrow files of equal-length sequences.

The ids of all documents, in ascending order of ``doc_id``, are cut into sequences
of ``length`` ids. A file holds batches of equally many rows with two columns of
fixed-size lists: ``ids`` and ``mask`` (false for the padding at the file's end).
Row r of a file is thus in a known batch at a known place, and readers map the
file into memory and take any sequence without copying. A table of places says
where each document lies.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voronoi.llm.bpe import byte_letters
from voronoi.llm.pieces import OTHER_CHARACTERS, PieceIds, pack
from voronoi.llm.storage import stored
from voronoi.llm.words import slices
from voronoi.sources.storage import fresh_dir

_ROWS = 64
_SPACES_JOINED = re.compile(r"\s ")
# Where byte-level tokenizers cut texts before merging, for texts without unusual characters.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


class TextTokenizer:
    """Whole texts to ids with a tokenizer file of the tokenizers library, one per Python worker.

    Byte-level tokenizers never join a letter or sign with a space behind it, so texts
    are encoded from one space to the next. Frequent pieces are encoded once, and the others
    word by word with the library's merge model. Texts where such cuts are not safe, and all
    texts with other kinds of tokenizer, go through the tokenizer as a whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        cut = parts.get("pre_tokenizer") or {}
        self.by_word = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
                        and not cut.get("add_prefix_space") and not parts.get("normalizer")
                        and parts["model"].get("type") == "BPE")
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = PieceIds(lambda words: [self._merged(w) for w in words])
        self.leading = PieceIds(lambda pieces: self.words.joined(
            [_WORDS.findall(p) for p in pieces]), 20_000)
        self.following = PieceIds(self.after_space)

    def _merged(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(self.letters)
        return pack([t.id for t in self.model.tokenize(spelled)])

    def after_space(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of every piece with a space before it."""
        return self.words.joined([_WORDS.findall(" " + p) for p in pieces])

    def by_words(self, text: str) -> np.ndarray:
        """Ids of a text that is ``separable``, without keeping its pieces."""
        return self.words.of(_WORDS.findall(text))

    def separable(self, text: str) -> bool:
        """Whether the pieces between the text's spaces have the same ids on their own."""
        return self.by_word and not (
            OTHER_CHARACTERS.search(text) or _SPACES_JOINED.search(text)
            or any(a in text for a in self.added))

    def encode(self, text: str) -> np.ndarray:
        if not self.separable(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        first, *rest = text.split(" ")
        return np.concatenate([self.leading.of([first]), self.following.of(rest)])


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> TextTokenizer:
    """The tokenizer of this Python worker; its pieces stay known from task to task."""
    return TextTokenizer(definition)


class TokenFileWriter:
    """Appends ids to one file and writes a batch whenever enough sequences are full."""

    def __init__(self, path: str, length: int, kind: np.dtype):
        self.length, self.kind = length, kind
        self.lists = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                ("mask", pa.list_(pa.bool_(), length))])
        system, inner = pafs.FileSystem.from_uri(path)
        self.sink = system.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.sink, self.lists)
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0

    def append(self, ids: np.ndarray) -> int:
        """Add a document's ids; returns the place of the first one in the file."""
        place = self.written + self.held
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        if self.held >= _ROWS * self.length:
            self._write(self.held // (_ROWS * self.length) * _ROWS * self.length)
        return place

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        for at in range(0, count, _ROWS * self.length):
            part = ids[at:min(at + _ROWS * self.length, count)]
            full = -len(part) % self.length
            mask = np.ones(len(part) + full, bool)
            mask[len(part):] = False
            self.writer.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
                for values in (np.pad(part, (0, full)), mask)], schema=self.lists))
        self.waiting, self.held = [ids[count:]], self.held - count
        self.written += count

    def close(self) -> None:
        if self.held:
            self._write(self.held)
        self.writer.close()
        self.sink.close()


class TokenFile:
    """Random access to the sequences of a file and to ids that run over several of them."""

    def __init__(self, path: str):
        system, inner = pafs.FileSystem.from_uri(path)
        source = pa.memory_map(inner) if isinstance(system, pafs.LocalFileSystem) else \
            system.open_input_file(inner)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size
        self.at, self.batch = -1, None

    def _column(self, number: int, name: str) -> np.ndarray:
        if number != self.at:
            self.at, self.batch = number, self.reader.get_batch(number)
        return self.batch.column(name).flatten().to_numpy(zero_copy_only=name == "ids")

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, mask) of one sequence; the ids are a view of the file."""
        place = row % _ROWS * self.length
        return tuple(self._column(row // _ROWS, c)[place:place + self.length]
                     for c in ("ids", "mask"))

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` on."""
        size, parts = _ROWS * self.length, []
        while count:
            part = self._column(start // size, "ids")[start % size:start % size + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int = 0,
                      length: int = 2048, folder: str | None = None) -> DataFrame:
    """Write the ids of every whole text and return the places: ``doc_id, file, place, start, n_tokens``.

    Each document ends with ``end_id``, so null and empty texts have one id. ``start``
    counts the ids of all documents before it. Null ids come first; rows with the same
    id follow each other in order of their texts' hashes. An empty table gives no places.

    Files lie in ``folder`` (default: a new one in the shared folder), which every executor must
    reach. A task that is run again writes a new file, and only files of tasks that
    succeeded are in the table of places.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    folder = folder or fresh_dir(spark, "token-files")
    if "://" not in folder:
        os.makedirs(folder, exist_ok=True)
    else:
        system, inner = pafs.FileSystem.from_uri(folder)
        system.create_dir(inner)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = tokenizer = None
        part_number = TaskContext.get().partitionId()
        path = f"{folder}/{part_number:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for part in slices(batch, "text"):
                if writer is None:
                    tokenizer = worker_tokenizer(definition.value)
                    small = max(tokenizer.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
                    writer = TokenFileWriter(path, length, np.dtype("u2" if small else "u4"))
                places, counts = [], []
                for text in part.column("text").to_pylist():
                    ids = np.append(tokenizer.encode(text or ""), end_id)
                    places.append(writer.append(ids))
                    counts.append(len(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([part_number] * len(places), pa.int32()),
                     pa.array([path] * len(places), pa.string()), pa.array(places, pa.int64()),
                     pa.array(counts, pa.int64())],
                    ["doc_id", "part", "file", "place", "n_tokens"])
        if writer is not None:
            writer.close()

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie") \
        .sortWithinPartitions("doc_id", "tie").drop("tie")
    places = stored(ordered.mapInArrow(
        write, "doc_id long, part int, file string, place long, n_tokens long"), "token-places")
    # One row per written part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = places.groupBy("part").agg(F.sum("n_tokens").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return places.join(parts, "part").select(
        "doc_id", "file", "place", (F.col("before") + F.col("place")).alias("start"), "n_tokens")


def read_token_files(places: DataFrame) -> DataFrame:
    """``places`` with ``ids``: the document's ids from its file, packed as little-endian 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                packed = []
                for name, place, count in zip(*(part.column(c).to_pylist()
                                                for c in ("file", "place", "n_tokens")), strict=True):
                    if name != path:
                        path, file = name, TokenFile(name)
                    packed.append(file.ids(place, count).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(packed, pa.binary())],
                                                 [*part.schema.names, "ids"])

    return places.mapInArrow(read, places.withColumn("ids", F.lit(b"")).schema)
