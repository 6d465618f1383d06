"""Byte-level BPE encoding and decoding with a global shuffle of distinct words.

Encoding splits every text into pre-tokens ("words") and encodes each distinct
word once, wherever in the corpus it stands:

1. Texts are read in blocks of some megabytes.  A block keeps its distinct words
   and, for every position of its texts, which of them stands there.
2. The blocks' words are shuffled by word.  Equal words meet, are encoded once,
   and the ids go back to the blocks that asked.  A word in a third of all
   texts still comes only once from each block.
3. Each block puts the ids at the positions of its words, text by text.

Positions travel once, compressed, and texts not at all.  Decoding looks every
id up in the table of token bytes.

Step 1 is the source of both later steps, which share its shuffle, so documents
should come from a stored table: a lost block is then read again as it was.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.llm.batches import bound_batches

# The pattern that the rank files were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode has it; `\s` of the regex module also takes four separators of ASCII.
CLASSES = (r"\p{L}", r"\p{N}", r"\p{White_Space}")


def _split_pattern(letters: str, numbers: str, space: str) -> str:
    """``SPLIT`` with its classes of characters written as given."""
    written = {
        r"[^\s\p{L}\p{N}]": f"[^{space}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{space}]",
        r"\S": f"[^{space}]",
    }
    return re.sub("|".join(map(re.escape, written)), lambda found: written[found[0]], SPLIT)


def _in_latin(kind: str) -> str:
    """The characters of a class among the first 256."""
    return "".join(re.escape(c) for c in map(chr, range(256)) if regex.match(kind, c))


WORDS = regex.compile(_split_pattern(*CLASSES))
LATIN_WORDS = re.compile(_split_pattern(*map(_in_latin, CLASSES)))

BLOCK_CHARS = 24_000_000
ANSWER_WORDS = 500_000  # words, or positions, that are put together at a time
RANKS = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _token_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=_token_ranks(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> pa.Array:
    """Bytes by token id."""
    by_id = {rank: token for token, rank in _token_ranks(ranks).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())


def split_words(text: str) -> list[str]:
    """The pre-tokens of a text.

    Python's own matcher is about three times as fast as the regex module's.  It
    knows no Unicode classes, but for texts in Latin-1 those are short lists.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return LATIN_WORDS.findall(text)


def _packed(column: pa.Array) -> bytes:
    sink, schema = pa.BufferOutputStream(), pa.schema([("c", column.type)])
    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(pa.record_batch([column], schema=schema))
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_all()["c"].combine_chunks()


def _squeezed(numbers: np.ndarray) -> bytes:
    """Compressed whole numbers: first the lowest bytes of all, then the next."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).ravel())


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _block(number: int, ids: list[pa.Array], words: dict[str, int], places: list[np.ndarray]) -> pa.RecordBatch:
    block = TaskContext.get().partitionId() << 32 | number
    lengths, at = np.array([len(p) for p in places]), np.concatenate([np.zeros(0, np.uint32), *places])
    columns = [_packed(pa.concat_arrays(ids)), _squeezed(lengths), _packed(pa.array(list(words), pa.large_string())), _squeezed(at)]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *[pa.array([c], pa.binary()) for c in columns]], ["block", "doc", "lengths", "words", "places"])


def _split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over (id, text): one row a block."""
    number = chars = 0
    ids: list[pa.Array] = []
    places: list[np.ndarray] = []
    words: dict[str, int] = defaultdict()
    words.default_factory = words.__len__  # a new word gets the next number
    for batch in batches:
        first = 0
        for row, text in enumerate(batch.column(1)):
            text = text.as_py() or ""
            places.append(np.fromiter(map(words.__getitem__, split_words(text)), np.uint32))
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield _block(number, [*ids, batch.column(0)[first : row + 1]], words, places)
                number, chars, first, ids, places = number + 1, 0, row + 1, [], []
                words.clear()
        ids.append(batch.column(0)[first:])
    if places:
        yield _block(number, ids, words, places)


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, packed in zip(batch["block"], batch["words"]):
            words = _unpacked(packed.as_py())
            for i in range(0, len(words), 50_000):
                part = words[i : i + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * len(part), pa.int64()), pa.array(np.arange(i, i + len(part), dtype=np.int32)), part.cast(pa.string())],
                    ["block", "number", "word"],
                )


def _answers(blocks: list[np.ndarray], numbers: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each block that asked: the numbers of its words, and their ids."""
    block, number, rows = np.concatenate(blocks), np.concatenate(numbers), []
    order = np.argsort(block, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(block[order])) + 1, block.size)
    for own in np.split(order, ends[:-1]):
        found = [ids[i] for i in own]
        rows.append((block[own[0]], _squeezed(number[own]), _squeezed(np.array([len(f) for f in found])), _squeezed(np.concatenate(found))))
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["block", "numbers", "sizes", "ids"])


def _encode_sorted(ranks: bytes):
    """For ``mapInArrow`` over words in order: each run of one word is encoded once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found, encoder = None, np.zeros(0, np.int32), _encoder(ranks)
        blocks: list[np.ndarray] = []
        numbers: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        for batch in batches:
            for word in batch["word"].to_pylist():
                if word != last:
                    last, found = word, np.array(encoder.encode_ordinary(word), np.int32)
                ids.append(found)
            blocks.append(batch["block"].to_numpy())
            numbers.append(batch["number"].to_numpy())
            if len(ids) >= ANSWER_WORDS:
                yield _answers(blocks, numbers, ids)
                blocks, numbers, ids = [], [], []
        if ids:
            yield _answers(blocks, numbers, ids)

    return encode


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over blocks and their answers: documents with the ids of their texts."""
    for batch in batches:
        for docs, lengths, words, places, answers in zip(*(batch[c] for c in ("doc", "lengths", "words", "places", "answers"))):
            docs, lengths, places = _unpacked(docs.as_py()), _numbers(lengths.as_py()), _numbers(places.as_py())
            parts = [[_numbers(a[c]) for a in answers.as_py() or []] for c in ("numbers", "sizes", "ids")]
            number, sizes, ids = (np.concatenate([np.zeros(0, np.uint32), *p]).astype(np.int64) for p in parts)
            order = np.argsort(number)
            if not np.array_equal(number[order], np.arange(len(_unpacked(words.as_py())))):
                raise ValueError("a block's words changed between two readings; read documents from a stored table")
            starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
            ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
            first = 0
            while first < len(docs):  # some documents at a time
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + ANSWER_WORDS, "right")) - 1)
                at = places[ends[first] : ends[last]]
                upto = np.append(0, np.cumsum(sizes[at]))
                flat = ids[np.repeat(starts[at] - upto[:-1], sizes[at]) + np.arange(upto[-1])].astype(np.int32)
                own = upto[ends[first : last + 1] - ends[first]].astype(np.int32)
                yield pa.RecordBatch.from_arrays([docs[first:last], pa.ListArray.from_arrays(pa.array(own), pa.array(flat))], ["doc", "ids"])
                first = last


def _decode_batches(ranks: bytes, ids: str):
    """For ``mapInArrow``: rows plus ``decoded``, the bytes of their arrays of token ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch[ids]
            lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
            tokens = _token_bytes(ranks).take(pc.list_flatten(rows))
            _, starts, data = tokens.buffers()
            starts = np.frombuffer(starts, np.int64)[: len(tokens) + 1]
            ends = starts[np.append(0, np.cumsum(lengths))]
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), data]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return decode


def encode(docs: DataFrame, ranks: bytes, text: str = "text", id_col: str = "doc_id", decoded: bool = False) -> DataFrame:
    """The id and ``ids array<int>`` of each row of ``docs``, without special tokens.

    With ``decoded`` also what :func:`decode` adds, from the same Python worker
    that puts the ids together: a task then needs one worker, not two.  Null and
    empty texts have no ids.  Rows that repeat an id are each returned, and null
    ids are kept.  An empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    blocks = docs.select(id_col, text).mapInArrow(_split_blocks, "block long, doc binary, lengths binary, words binary, places binary")
    blocks = blocks.repartition("block")
    words = blocks.mapInArrow(_list_words, "block long, number int, word string")
    coded = words.repartition("word").sortWithinPartitions("word")
    coded = coded.mapInArrow(_encode_sorted(ranks), "block long, numbers binary, sizes binary, ids binary")
    answers = coded.groupBy("block").agg(F.collect_list(F.struct("numbers", "sizes", "ids")).alias("answers"))
    # a block of empty texts has no words, and still its documents
    met, columns = blocks.join(answers, "block", "left"), f"doc {kind}, ids array<int>"
    if decoded:
        decode_batches = _decode_batches(ranks, "ids")
        found = met.mapInArrow(lambda batches: decode_batches(_assemble(batches)), f"{columns}, decoded binary")
    else:
        found = met.mapInArrow(_assemble, columns)
    return found.withColumnRenamed("doc", id_col)


def decode(coded: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """``coded`` plus ``decoded``, the bytes of its arrays of token ids.

    The table of token bytes, which the vocabulary bounds, is joined to the ids
    and each row put together in order.  Null counts as empty.
    """

    return coded.mapInArrow(_decode_batches(ranks, ids), T.StructType([*coded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def round_trip(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the bytes decoded from them."""
    ranks = read_ranks(ranks_path)
    coded = encode(spark.read.parquet(f"{root}/documents.parquet"), ranks, decoded=True)
    # as JSON: [1,2,3]
    listed = F.replace(F.replace(F.to_json("ids"), F.lit("[")), F.lit("]"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
