"""Token ids in compact binary files, written in document order and read back.

Texts are dealt by ranges of their ids and tokenized once. The counts of all ids
over the whole table give one length-limited Huffman code. Each file holds the
code's lengths and then independent blocks: documents, numbers of ids,
checkpoints into the bit stream, and the stream.

Defined cases: a NULL text is empty, an empty text has the end id only; a NULL
document id comes first; rows with equal ids stand side by side, ordered by text
hash; the literal text of an added token, such as an end mark, gives that token's id;
an empty table gives no files and no rows.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.arrays import ragged, text_slices
from kiln.llm.files import open_for_reading, read_files, rewrite_files, write_files
from kiln.llm.huffman import Codebook, code_lengths
from kiln.llm.wordpieces import ASCII_SPACE, WordEncoder, shifted

MAGIC = b"TOKENIDS1"
BLOCK = "<QQQQ"  # documents, ids, 64-bit words, checkpoints
COUNTED = 1 << 16
IDS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.large_binary())])

PLAIN = np.array([chr(c).isalpha() if c < 128 else False for c in range(256)])
MARK = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Where the usual split pattern of byte-level tokenizers always starts a
    token: at white space after other characters, after a lone line end, and at
    a mark after a letter. Other starts may be missed; none is wrong."""
    space = ASCII_SPACE[data]
    before, second, third = shifted(data, 1), shifted(data, 2), shifted(data, 3)
    # Characters of two or three bytes led by these may themselves be white space.
    wide = (before >= 128) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    solid = ~shifted(space, 1) & ~wide
    solid[:1] = False
    accented = (second == 0xC3) & (before != 0x97) & (before != 0xB7)
    lone_end = (before == 10) & shifted(solid & space, 1) & ~space & ((data < 128) | (data == 0xC3))
    return (space & solid) | lone_end | (MARK[data] & (PLAIN[before] | accented))


def whole_tokens(cuts: Callable[[np.ndarray], np.ndarray], tokens: list[bytes]) -> Callable[[np.ndarray], np.ndarray]:
    """``cuts`` without those inside one of ``tokens``, which the tokenizer finds
    in the text before it splits the rest."""

    def outside(data: np.ndarray) -> np.ndarray:
        cut, raw = cuts(data), data.tobytes()
        for token in tokens:
            at = raw.find(token)
            while at >= 0:
                cut[at + 1 : at + len(token)] = False
                at = raw.find(token, at + 1)
        return cut

    return outside


#: Bytes of words that a worker remembers. The library takes longer over a new word than
#: over looking up a known one, and texts keep bringing new words.
WORD_MEMORY = 192 << 20
_encoders: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder for a tokenizer; one stays in memory."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not spec.get("normalizer")
        added = spec.get("added_tokens") or []
        # Added tokens of these kinds depend on the text around them.
        usual = usual and not any(t.get(k) for t in added for k in ("lstrip", "rstrip", "single_word"))
        cuts = whole_tokens(byte_level_cuts, [t["content"].encode() for t in added if t["content"]]) if usual else (lambda data: np.zeros(len(data), bool))
        _encoders.clear()
        _encoders[key] = WordEncoder(cuts, lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], WORD_MEMORY)
    return _encoders[key]


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Files of raw ids in document order; the report."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(out: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> int:
        encode, n = encoder(tokenizer_json), 0
        with pa.ipc.new_stream(out, IDS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for batch in batches:
                for row, data, offsets in text_slices(batch.column(1)):
                    ids, counts = encode(data, offsets)
                    ends = np.cumsum(counts + 1)
                    full = np.full(int(ends[-1]), end_id, np.uint32)
                    full[ragged(ends - counts - 1, counts)] = ids
                    at = np.concatenate([[0], ends * 4])
                    blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(full)])
                    stream.write_batch(pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(counts)), pa.array(counts + 1), blobs], schema=IDS))
                    n += len(full)
        return n

    return write_files(rows, write, "raw-ids", ".arrow")


def raw_blocks(path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(document ids, numbers of ids, ids) of each block of a file of raw ids."""
    with open_for_reading(path) as stream, pa.ipc.open_stream(stream) as batches:
        for batch in batches:
            _, offsets, data = batch.column(2).buffers()
            n = int(np.frombuffer(offsets, np.int64)[batch.num_rows])
            yield batch.column(0), batch.column(1).to_numpy(), np.frombuffer(data, np.uint32, n // 4)


def count_ids(raw: DataFrame) -> np.ndarray:
    """How often each id occurs. Each file gives one row of counts for each range
    of ``COUNTED`` ids; their sums are as long as the vocabulary."""

    def count(row: dict) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for _, _, ids in raw_blocks(row["path"]):
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
        total = np.pad(total, (0, -len(total) % COUNTED)).reshape(-1, COUNTED)
        yield pa.RecordBatch.from_pydict({"low": pa.array(range(len(total)), pa.int32()), "counts": pa.array([x.tobytes() for x in total], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table["counts"].to_pylist())
        return pa.table({"low": table["low"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "low int, counts binary"
    sums = read_files(raw, count, schema).groupBy("low").applyInArrow(add, schema).toArrow().to_pylist()
    counts = np.zeros((max((r["low"] for r in sums), default=0) + 1, COUNTED), np.int64)
    for r in sums:
        counts[r["low"]] = np.frombuffer(r["counts"], np.int64)
    return counts.reshape(-1)


def compress(raw: DataFrame) -> DataFrame:
    """Files in the compact format from files of raw ids; the report."""
    counts = count_ids(raw)
    lengths = code_lengths(counts, int(np.count_nonzero(counts)).bit_length() + 2)
    packed = zlib.compress(lengths.tobytes())

    def write(out: pa.NativeFile, path: str) -> int:
        book, n = Codebook(np.frombuffer(zlib.decompress(packed), np.uint8)), 0
        out.write(MAGIC + struct.pack("<Q", len(packed)) + packed)
        for doc_ids, sizes, ids in raw_blocks(path):
            words, checkpoints = book.encode(ids)
            out.write(struct.pack(BLOCK, len(sizes), len(ids), len(words), len(checkpoints)))
            known = np.asarray(doc_ids.is_valid()).astype(np.uint8)
            for part in (known, doc_ids.fill_null(0).to_numpy(), sizes.astype(np.int64), checkpoints, words):
                out.write(part.tobytes())
            n += len(ids)
        return n

    return rewrite_files(raw, write, "token-files", ".ids")


def read_blocks(path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(document ids, numbers of ids, ids) of each block of a compact file."""
    with open_for_reading(path) as stream:
        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"not a file of token ids: {path}")
        (size,) = struct.unpack("<Q", stream.read(8))
        book = Codebook(np.frombuffer(zlib.decompress(stream.read(size)), np.uint8))
        while head := stream.read(struct.calcsize(BLOCK)):
            docs, n, words, checkpoints = struct.unpack(BLOCK, head)
            known = np.frombuffer(stream.read(docs), np.uint8)
            doc_ids, sizes = (np.frombuffer(stream.read(docs * 8), np.int64) for _ in range(2))
            marks = np.frombuffer(stream.read(checkpoints * 8), np.uint64)
            ids = book.decode(np.frombuffer(stream.read(words * 8), np.uint64), marks, n)
            yield pa.array(doc_ids, mask=known == 0), sizes, ids


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts with a tokenizers file and store the ids; the report
    has each file's place in the order of documents (``part``)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return compress(tokenize(docs, f.read(), end_id))


def read_token_files(report: DataFrame) -> DataFrame:
    """Per document in the files: where its ids start among all, how many there
    are, and the crc32 of the ids as little-endian 32-bit integers."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = report.withColumn("before", F.coalesce(F.sum("units").over(before), F.lit(0).cast("long")))

    def read(row: dict) -> Iterator[pa.RecordBatch]:
        start = row["before"]
        for doc_ids, sizes, ids in read_blocks(row["path"]):
            ends, raw = np.cumsum(sizes), memoryview(ids.astype("<u4").tobytes())
            crcs = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "start": start + ends - sizes, "n_tokens": sizes, "ids_crc32": pa.array(crcs, pa.int64())})
            start += len(ids)

    return read_files(placed, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_token_ids(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all documents and list what the files hold."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, path))
