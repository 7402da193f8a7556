"""Token ids of documents in Parquet files that training jobs can read in part.

One row holds the ids of one document as a list, in order of doc_id over all files. Each
column is stored for the way in which it is read:

* ids are few different values, so each row group has a dictionary of them and the pages hold
  short indexes into it;
* doc_id, the position and the length grow slowly or are small, so they are stored as
  differences. Lengths and positions can be read without touching the ids;
* row groups and pages are small and have an index of their smallest and largest doc_id, so
  that a reader of some documents skips the pages of all others.

A file knows where each document starts within it. Where it starts in the whole corpus follows
from the lengths of earlier files, which the reader adds up from the length column alone.
"""

from __future__ import annotations

import functools
import itertools
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Long texts are read in parts of about this many bytes, cut between words.
PART = 1 << 20
#: Words whose ids a task keeps, and bytes in them, about.
KNOWN_WORDS, KNOWN_BYTES = 1_000_000, 64 << 20
#: Bytes of a row group and of a page, and rows of a page.
ROW_GROUP, PAGE, PAGE_ROWS = 64 << 20, 256 << 10, 1000

_SPACE = re.compile(rb"[\t-\r ]")
#: Latin letters end before this one.
_AFTER_LATIN = "\u0250"


class _Encoder:
    """Token ids of texts, for tokenizers that drop white space, so that the ids of a text are
    those of its words. The ids of each word are looked up once.

    Most words are Latin letters, perhaps with a full stop or comma behind them. If the tokenizer
    lower-cases letters and keeps them apart from other signs, such words go straight to its
    model, which takes a quarter of the time."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # The model writes each byte of a letter outside ASCII as a letter of its own.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, ord(_AFTER_LATIN))}
        samples = ["a", "Word", "Été", "straße", "don", "s", "ÅNGSTRÖM", "Żółć"]
        apart = self._ids(samples)
        if self.tokenizer.encode(" \n\t".join(samples), add_special_tokens=False).ids != sum(apart, []):
            raise ValueError("the tokenizer keeps white space between words")
        self.ends_with = dict(zip(".,;:!?", self._ids(list(".,;:!?"))))
        cut = self._ids([w + "." for w in samples]) == [ids + self.ends_with["."] for ids in apart]
        self.direct = cut and apart == [self._letters(w.lower()) for w in samples]
        self._forget()

    def _ids(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, word: str) -> list[int]:
        """Ids of a word of lower-case Latin letters."""
        return [token.id for token in self.model.tokenize(word if word.isascii() else word.translate(self.written))]

    def _forget(self) -> None:
        self.known: dict[bytes, int] = defaultdict(itertools.count().__next__)
        self.held = 0
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _look_up(self, words: list[str]) -> list[list[int]]:
        if not self.direct:
            return self._ids(words)
        stems = [w[:-1] if w[-1] in self.ends_with else w for w in words]
        # Lower case can end a run of letters: a dotted capital I becomes i and a mark.
        stems = [low if (low := s.lower()).isalpha() and max(s) < _AFTER_LATIN else None for s in stems]
        ids = {s: self._letters(s) for s in set(stems) - {None}}
        others = iter(self._ids([w for w, s in zip(words, stems) if s is None]))
        return [next(others) if s is None else ids[s] + self.ends_with.get(w[-1], []) for w, s in zip(words, stems)]

    def _learn(self) -> None:
        new = list(itertools.islice(self.known, len(self.ends) - 1, None))
        found = self._look_up([w.decode() for w in new])
        ends = np.cumsum([len(ids) for ids in found], dtype=np.int64)
        self.ids = np.concatenate((self.ids, np.fromiter(itertools.chain.from_iterable(found), np.int32)))
        self.ends = np.concatenate((self.ends, self.ends[-1] + ends))
        self.held += sum(map(len, new))

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.known) > KNOWN_WORDS or self.held > KNOWN_BYTES:
            self._forget()
        number = self.known.__getitem__
        words = [np.fromiter(map(number, text.split()), np.int32) for text in texts]
        if len(self.known) >= len(self.ends):
            self._learn()
        return [self._gather(w) for w in words]

    def _gather(self, words: np.ndarray) -> np.ndarray:
        first, sizes = self.ends[words], self.ends[words + 1] - self.ends[words]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(first - before, sizes) + np.arange(sizes.sum())]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """Kept for the next task of the same Python process, with the words that it knows."""
    return _Encoder(definition)


def _parts(text: bytes) -> Iterator[bytes]:
    start = 0
    while len(text) - start > PART:
        space = _SPACE.search(text, start + PART)
        if space is None:
            break
        yield text[start : space.start()]
        start = space.end()
    yield text[start:]


def _encoded(definition: str, end_id: int):
    """(doc_id, text) as rows of a file: position in the file, length and ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, position = _encoder(definition), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.int32)
        for batch in batches:
            parts, counts, size, first = [], [], 0, 0
            for row, text in enumerate(batch.column("text")):
                cut = list(_parts(text.as_py() or b""))
                parts += cut
                counts.append(len(cut))
                size += sum(map(len, cut))
                if size < PART and row < len(batch) - 1:
                    continue
                found = iter(encoder(parts))
                ids = [np.concatenate([*itertools.islice(found, n), end]) for n in counts]
                sizes = np.array([len(i) for i in ids], np.int64)
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(ids)))
                rows = batch.column("doc_id").slice(first, len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), shard, np.int32)), rows, pa.array(position + ends - sizes), pa.array(sizes), lists], ["shard", "doc_id", "position", "n_tokens", "tokens"])
                position += int(ends[-1])
                parts, counts, size, first = [], [], 0, row + 1

    return run


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Write the ids of each text of ``docs`` (doc_id, text), followed by ``end_id``, to the new
    folder ``folder``, in ascending doc_id order (null first; rows that share an id by a hash
    of the text). ``tokenizer`` is the file of a tokenizer that drops white space; its contents go
    to the tasks. A null or empty text has the end id only."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_encoded(definition, end_id), "shard int, doc_id long, position long, n_tokens long, tokens array<int>")
    options = {"parquet.writer.version": "v2", "parquet.block.size": ROW_GROUP, "parquet.page.size": PAGE, "parquet.page.row.count.limit": PAGE_ROWS, "compression": "zstd"}
    deltas = {f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "position", "n_tokens")}
    rows.write.options(**options, **deltas).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens`` of the
    documents in ``folder``. Only the columns that are used are read, and filters on doc_id reach
    the files."""
    files = spark.read.parquet(folder)
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row for each file.
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return files.join(F.broadcast(before), "shard").select("doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` (from ``read_tokens``) with ``ids_crc32``, the CRC-32 of each document's ids as
    little-endian unsigned 32-bit integers, instead of the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = memoryview(lists.values.to_numpy().astype("<u4")).cast("B"), lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in itertools.pairwise(ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
