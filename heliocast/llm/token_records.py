"""Token ids of whole texts in length-delimited binary record files with an offset index.

A file is a run of records in ascending document order. All numbers are little-endian::

    payload length      8 bytes, unsigned
    length checksum     4 bytes, masked CRC-32 of the 8 length bytes
    payload             document id (8 bytes, signed), bytes per token id (1 byte), token ids
    payload checksum    4 bytes, masked CRC-32 of the payload
    end mark            1 byte, a line feed

A masked checksum is the CRC rotated right by 15 bits plus 0xA282EAD8, so that checksums of
data that itself holds checksums stay sound. Token ids take 2 bytes each when the vocabulary
has at most 65,536 entries, otherwise 4. Spark's own writers and readers move the files, so
they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliocast.llm.arrow_text import text_slices
from heliocast.session import BATCH_BYTES, scratch_path, setting

PIECES = 100_000  # encoded pieces that a task process keeps, and as many older ones
_HEAD = struct.Struct("<QI")
_PAYLOAD = struct.Struct("<qB")
_CHECK = struct.Struct("<I")
NO_ID = -(2**63)  # stands for a NULL document id

# White space that may join its neighbours to one token. In texts without any, a token ends
# before each space and each line feed, and between a letter and the marks that follow it.
_JOINING = ("  ", " \n", "\n ", "\n\n\n",
            *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # not the apostrophe, which may join letters
# Byte-level models write bytes as characters; those of letters that are not printed move up.
_SIGNS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
_SPACE = chr(_SIGNS[32])


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: bytes, width: int) -> bytes:
    """One record without its end mark, which Spark's text writer adds."""
    payload = _PAYLOAD.pack(doc_id, width) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join((length, _CHECK.pack(masked_crc(length)), payload,
                     _CHECK.pack(masked_crc(payload))))


def records(data: bytes) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Offset, length, document id and token ids of each record; damage raises an error."""
    at = 0
    while at < len(data):
        size, check = _HEAD.unpack_from(data, at)
        begin = at + _HEAD.size
        end = begin + size
        payload = data[begin:end]
        if (check != masked_crc(data[at:at + 8]) or len(payload) < size
                or _CHECK.unpack_from(data, end)[0] != masked_crc(payload)):
            raise ValueError(f"damaged record at byte {at}")
        doc_id, width = _PAYLOAD.unpack_from(payload)
        yield at, end + 5 - at, doc_id, np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD.size)
        at = end + 5


class _Encoder:
    """A tokenizer that encodes each distinct space-led piece once per task process.

    A word of letters alone is one unit to a byte-level tokenizer, so it goes to the model
    directly. Marks after a word are a unit of their own, encoded once for all words.
    """

    kept: dict[str, "_Encoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.direct = self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 2**16 else 4
        self.kind = "H" if self.width == 2 else "I"
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = (*_JOINING, *(t.content for t in added))  # texts with any of these aren't split
        self.feed, blank = self._encode(["\n", " "])
        self.blanks = {"": blank, "\n": self.feed}
        self.pieces: dict[str, bytes] = dict(self.blanks)
        self.older: dict[str, bytes] = {}

    @classmethod
    def at(cls, path: str) -> "_Encoder":
        if path not in cls.kept:
            cls.kept[path] = cls(path)
        return cls.kept[path]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.kind, e.ids).tobytes() for e in found]

    def _word(self, word: str) -> bytes:
        """Token ids of letters with the space or the line feed before them."""
        start, text = (self.feed, word[1:]) if word[0] == "\n" else (b"", " " + word)
        text = text.replace(" ", _SPACE) if text.isascii() else text.encode().decode("latin-1").translate(_SIGNS)
        return start + array(self.kind, [t.id for t in self.model.tokenize(text)]).tobytes()

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """Token ids of distinct pieces, each with the space or the line feed before it."""
        known, older = self.pieces, self.older
        found = list(map(known.get, pieces))
        fresh = [i for i, ids in enumerate(found) if ids is None]
        others, marks = [], {}
        for i in fresh:
            piece = pieces[i]
            ids = older.get(piece)
            if ids is None:
                word = piece.rstrip(_MARKS)
                if not self.direct or not (word.isalpha() or word[:1] == "\n" and word[1:].isalpha()):
                    others.append(i)
                    continue
                ids = known.get(word) or older.get(word)
                if ids is None:
                    ids = known[word] = self._word(word)
                if len(word) < len(piece):
                    end = piece[len(word):]
                    if end not in marks:
                        marks[end], = self._encode([end])
                    ids += marks[end]
            found[i] = known[piece] = ids
        lines = [pieces[i][1:] if pieces[i][0] == "\n" else " " + pieces[i] for i in others]
        for i, ids in zip(others, self._encode(lines)):
            found[i] = known[pieces[i]] = self.feed + ids if pieces[i][0] == "\n" else ids
        return found

    def encode(self, texts: list[str], memory: int = PIECES) -> list[bytes]:
        """Token ids of each text, equal to those of encoding it whole.

        Pieces are kept in two halves. When the newer one is full it becomes the older one, so
        only pieces that were not met for a while are forgotten.
        """
        if len(self.pieces) > memory:
            self.older, self.pieces = self.pieces, dict(self.blanks)
        out, split = [b""] * len(texts), []
        for i, text in enumerate(texts):
            if text.endswith("\n\n") or any(part in text for part in self.whole):
                out[i], = self._encode([text])
            else:
                split.append(i)
        # A line feed before each text makes its first piece like those of other lines.
        lines = pa.array(["\n" + texts[i].replace("\n", " \n") for i in split], pa.large_string())
        parts = pc.split_pattern(lines, " ")
        pieces = parts.flatten().dictionary_encode()
        ids = pa.array(self._piece_ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()),
                       pa.large_binary()).take(pieces.indices)
        _, places, data = ids.buffers()
        bounds = np.frombuffer(places, np.int64)[np.asarray(parts.offsets)].tolist()
        for i, begin, end in zip(split, bounds, bounds[1:]):
            out[i] = data[begin + len(self.feed):end].to_pybytes()
        return out


def _write(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder.at(path)
        end = end_id.to_bytes(encoder.width, "little")
        for batch in batches:
            names = batch.column(0).fill_null(NO_ID).to_pylist()
            for part in text_slices(batch.column(1), 1 << 22):
                rows, texts = zip(*((i, raw.decode()) for i, raw in part.texts()))
                yield pa.record_batch({"record": pa.array(
                    [frame(names[i], ids + end, encoder.width)
                     for i, ids in zip(rows, encoder.encode(list(texts)))], pa.binary())})
    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            rows, start = [], 0
            for offset, length, doc_id, ids in records(content.as_py()):
                rows.append((None if doc_id == NO_ID else doc_id, offset, length, start, len(ids),
                             zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.record_batch({
                "file": pa.array([path.as_py()] * len(rows), pa.string()),
                **{name: pa.array(values, pa.int64()) for name, values in zip(
                    ["doc_id", "offset", "length", "start_in_file", "n_tokens", "ids_crc32"],
                    columns)}})


def write_token_records(docs: DataFrame, out_dir: str, tokenizer: str, end_id: int = 2,
                        id_col: str = "doc_id", text_col: str = "text",
                        file_bytes: int = 2**29) -> DataFrame:
    """Write the token ids of all texts to ``out_dir`` and return the index read back from it.

    Files in ``out_dir/records`` follow each other by name in ascending id order, NULL ids
    first. ``out_dir/index`` holds a row per record with its file, byte offset and length, for
    shuffled reads; ``start`` counts the token ids of all records before it. A NULL text is
    written as an empty one: the end id alone. Repeated rows are written as often as they
    come. Both folders must not exist yet. ``tokenizer`` is a file of the tokenizers library
    that every executor can open. Files hold as many records as stay within ``file_bytes`` even
    if all were as long as the longest, since each is read back as one value.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    longest = rows.agg(F.max(F.octet_length("text"))).first()[0] or 0
    docs_per_file = max(1, file_bytes // (4 * longest + 40))  # a token covers a byte at least
    with setting(spark, BATCH_BYTES, "4m"):  # several copies of a batch are in memory at once
        (rows.repartitionByRange(*order).sortWithinPartitions(*order)
         .mapInArrow(_write(tokenizer, end_id), "record binary")
         .select(F.col("record").cast("string"))
         .write.option("lineSep", "\n").option("maxRecordsPerFile", docs_per_file)
         .text(f"{out_dir}/records"))

        found = spark.read.format("binaryFile").load(f"{out_dir}/records").select("path", "content")
        (found.mapInArrow(_index, "file string, doc_id long, offset long, length long, "
                                  "start_in_file long, n_tokens long, ids_crc32 long")
         .write.parquet(f"{out_dir}/index"))
    index = spark.read.parquet(f"{out_dir}/index")

    # Spark numbers part files in the order of their partitions, then within each.
    number = [F.regexp_extract("file", r"part-(\d+)-", 1).cast("int"),
              F.regexp_extract("file", r"-c(\d+)\.", 1).cast("int")]
    earlier = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return index.join(files, "file").select(
        F.col("doc_id").alias(id_col), (F.col("before") + F.col("start_in_file")).alias("start"),
        "n_tokens", "ids_crc32", "file", "offset", "length")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token records of the whole ``documents`` table, in a fresh folder of the work folder."""
    return write_token_records(
        spark.read.parquet(f"{data_dir}/documents.parquet"), scratch_path(spark, "token_records"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
