"""Token ids in flat files that training reads by memory map.

A part is two files: ``.ids`` holds the token ids of its documents one after
another (unsigned 16-bit where the vocabulary fits, else 32-bit, little
endian), each document closed by an end id; ``.docs`` is an Arrow file with
each document's id and the 64-bit offset of its end within the part.  The
table of parts gives each part's base, the sum of all ids before it.

A task writes under a name of its own and reports it only when finished, so a
repeated or lost attempt leaves nothing that is read.  Null and empty texts
have the end id alone.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worksight.llm.expressions import stored, text_key
from worksight.session import new_run_dir

# Pieces of text whose ids a Python worker remembers, and the longest piece it remembers.
REMEMBERED = 500_000
LONGEST_PIECE = 40

# A word of A-Z that no further letter follows, other characters up to white space (both with
# the one space before them), or white space.  The separators \x1C-\x1F are no white space here.
PIECE = re.compile(
    r" ?[A-Za-z]++(?=[\x00-@\[-`{-\x7F]|\Z)| ?[\S\x1C-\x1F]+"
    r"|[^\S\x1C-\x1F]+(?![\S\x1C-\x1F])|[^\S\x1C-\x1F]+")
# Pieces that the vocabulary's rules for splitting words leave whole.
PLAIN = re.compile(r" ?(?:[A-Za-z]+|[0-9]+)")


def splits_at_pieces(rules: dict) -> bool:
    """Whether a vocabulary, given as its parsed JSON, encodes each ``PIECE`` on its own.

    Byte-level ones do, if they split words by the usual pattern and no other rule
    changes texts before or after.
    """
    splitting, model = rules.get("pre_tokenizer") or {}, rules["model"]
    return (
        splitting.get("type") == "ByteLevel"
        and splitting.get("use_regex", True)
        and not splitting.get("add_prefix_space", True)
        and not rules.get("normalizer")
        and model.get("type") == "BPE"
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )


class Encoder:
    """Encodes whole texts, and looks up pieces it has met before.

    Texts are encoded in one go if the vocabulary has other rules for splitting
    them, or if they spell out a token added to it, such as an end mark.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = splits_at_pieces(json.loads(vocabulary))
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _new(self, piece: str) -> bytes:
        if not PLAIN.fullmatch(piece):
            return self._ids(piece).tobytes()
        # Byte-level vocabularies spell printable ASCII as it is, and a space as this letter.
        tokens = self.tokenizer.model.tokenize(piece.replace(" ", "\u0120"))
        return np.array([t.id for t in tokens], self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_piece or any(token in text for token in self.added):
            return self._ids(text).tobytes()
        pieces = PIECE.findall(text)
        found = list(map(self.known.get, pieces))
        if None in found:
            met = {p: self._new(p) for p in {p for p, ids in zip(pieces, found) if ids is None}}
            found = [met[p] if ids is None else ids for p, ids in zip(pieces, found)]
            if len(self.known) < REMEMBERED:
                self.known.update((p, ids) for p, ids in met.items() if len(p) <= LONGEST_PIECE)
        return b"".join(found)


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> Encoder:
    """The encoder that all tasks of a Python worker share, with the pieces it has met."""
    return Encoder(vocabulary)


def _writer(folder: str, vocabulary: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total, docs, name = None, 0, 0, f"{folder}/{uuid.uuid4().hex}"
        for batch in batches:
            if not batch.num_rows:
                continue
            if encoder is None:
                encoder, first = worker_encoder(vocabulary), batch["id"].slice(0, 1)
                place = TaskContext.get().partitionId()
                end = np.array([end_id], encoder.dtype).tobytes()
                files, path = fs.FileSystem.from_uri(name)
                files.create_dir(os.path.dirname(path))
                ids = files.open_output_stream(path + ".ids")
                index_file = files.open_output_stream(path + ".docs")
                schema = pa.schema([("id", batch["id"].type), ("end", pa.uint64())])
                index = pa.ipc.new_file(index_file, schema)
            ends = []
            for text in batch["text"]:
                encoded = encoder.encode(text.as_py() or "") + end
                ids.write(encoded)
                total += len(encoded) // encoder.dtype.itemsize
                ends.append(total)
            docs += len(ends)
            index.write_batch(pa.record_batch([batch["id"], pa.array(ends, pa.uint64())], schema=schema))
        if encoder is not None:
            for file in (index, index_file, ids):
                file.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([place]), first, pa.array([name]), pa.array([encoder.dtype.itemsize]), pa.array([docs]),
                 pa.array([total])], ["place", "first", "part", "width", "n_docs", "n_tokens"])
    return write


def shared_folder(spark: SparkSession, folder: str) -> str:
    """``folder`` with the file system that Spark finds it on."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    qualified = found.makeQualified(path).toString()
    return qualified if "://" in qualified else "file://" + qualified.removeprefix("file:")


def write_tokens(docs: DataFrame, vocabulary: str, end_id: int = 0, folder: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` in order of their ids; returns the table of parts.

    ``vocabulary`` is the JSON text of a tokenizer.  ``folder`` must be one that all
    executors share; by default it lies below the checkpoint folder.  Rows that share
    an id, or have none, are ordered by a hash of their texts and may fill many parts.
    """
    folder = shared_folder(docs.sparkSession, folder or new_run_dir(docs.sparkSession, "token-files"))
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    parts = stored(
        rows.withColumn("key", text_key(F.col("text"))).repartitionByRange("id", "key")
        .sortWithinPartitions("id", "key").drop("key")
        .mapInArrow(_writer(folder, vocabulary, end_id),
                    f"place long, first {id_type}, part string, width long, n_docs long, n_tokens long"), "parts")
    # One row per part.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_part(part: str, width: int) -> tuple[np.ndarray, pa.Table]:
    """The ids of a part and its documents, memory-mapped where the file system allows it."""
    files, path = fs.FileSystem.from_uri(part)
    if isinstance(files, fs.LocalFileSystem):
        ids, docs = pa.memory_map(path + ".ids").read_buffer(), pa.memory_map(path + ".docs")
    else:
        ids, docs = files.open_input_file(path + ".ids").read_buffer(), files.open_input_file(path + ".docs")
    return np.frombuffer(ids, f"<u{width}"), pa.ipc.open_file(docs).read_all()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, docs = open_part(row["part"], row["width"])
            ends = docs["end"].to_numpy().astype(np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
            made = pa.table([docs["id"], pa.array(starts + row["base"]), pa.array(ends - starts),
                             pa.array(crcs, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])
            yield from made.combine_chunks().to_batches()


def read_digests(parts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document, read back from the files: its start, its number of ids and their CRC-32."""
    id_type = parts.schema["first"].dataType.simpleString()
    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.select("part", "width", "base").mapInArrow(
        _digests, f"id {id_type}, start long, n_tokens long, ids_crc32 long"
    ).withColumnRenamed("id", id_col)
