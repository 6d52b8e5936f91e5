"""Token ids in compressed files: static range asymmetric numeral systems (rANS) over interleaved blocks.

Texts are tokenized once.  The frequencies of all ids, scaled to a power of two, form one table that
every block shares.  A block holds whole documents in ascending order of their ids and has
LANES coder states that work on every LANES-th token, so numpy codes one row of tokens at a time.  Blocks
are rows of Parquet files: each carries its checkpoint (part, tokens before it, documents and their
lengths, final states) and a checksum, so any block can be decoded alone and in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.kept import Kept
from sensorwatch.llm.storage import stored
from sensorwatch.llm.wordhash import binaries, slices, text_buffers
from sensorwatch.session import scratch_path
from sensorwatch.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SCALE_BITS = 20
LANES = 2048
BLOCK_TOKENS = 1 << 19
KEPT_PIECES = 1 << 19
KEPT_LENGTH = 64  # characters of the longest piece whose ids are kept
PIECES_PER_CALL = 4096

# White space as the tokenizer's split pattern has it, and a run of other characters with one space before it or without.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_RUN = re.compile(f" ?[^{_SPACE}]+")
# Words of these letters are one unit of a byte-level tokenizer, with a space before them or without.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# The character that such a tokenizer has for each byte: itself if it is visible, else one from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = np.arange(256, dtype="<u4")
_BYTE_CHARACTERS[np.setdiff1d(np.arange(256), _VISIBLE)] = np.arange(0x100, 0x200 - len(_VISIBLE))


def byte_table(*values: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_ALNUM = byte_table(*(b for b in range(128) if chr(b).isalnum()))
_LETTER_LEAD = byte_table(*range(0xC3, 0xCA), 0xD0, 0xD1)  # first bytes of Latin and Cyrillic letters, and of two signs
_PRINTED, _SOLID, _BLANK, _BREAK, _MARK = 1, 2, 4, 8, 16
_KINDS = bytes(
    _PRINTED * (0x21 <= b < 0x7F)
    | _SOLID * (0x21 <= b < 0x7F or 0xC3 <= b < 0xE0 or 0xE4 <= b)  # no white space begins with these
    | _BLANK * (b == 0x20)
    | _BREAK * (0x09 <= b < 0x0E)  # white space other than the blank
    | _MARK * (0x21 <= b < 0x7F and not chr(b).isalnum())
    for b in range(256))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin in the UTF-8 bytes of texts, such that a text's ids are those of its pieces.

    The tokenizer's split pattern never joins a character with white space behind it, a blank and the word behind it with what
    is before them, or a letter or digit with a mark behind it.  Where a byte does not tell, the piece goes on.
    """
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    firsts = offsets[:-1][offsets[1:] > offsets[:-1]]
    printed, solid, blank = (kinds & kind != 0 for kind in (_PRINTED, _SOLID, _BLANK))
    begins = np.zeros(len(data), bool)
    begins[1:] = blank[1:] & printed[:-1]
    marks = np.flatnonzero(kinds[1:] & (_MARK | _BREAK)) + 1
    last, lead, line_end = data[marks - 1], data[marks - 2], kinds[marks] == _BREAK
    letter = _LETTER_LEAD[lead] & (last >= 0x80) & ((lead != 0xC3) | (last != 0x97) & (last != 0xB7))
    begins[marks[letter | _ALNUM[last] | line_end & printed[marks - 1]]] = True
    solid[firsts] = False  # a blank that ends a text has no word behind it
    begins[:-1] |= blank[:-1] & solid[1:]
    lone = marks[line_end & (letter | printed[marks - 1]) & (marks + 1 < len(data))] + 1
    begins[lone[solid[lone]]] = True  # what follows a single line end or tab is apart from it
    begins[firsts] = True
    return np.flatnonzero(begins)


def parts(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The bytes of ``ids`` from each start to its end."""
    data, size = ids.tobytes(), ids.itemsize
    return [data[low:high] for low, high in zip((starts * size).tolist(), (ends * size).tolist())]


class PieceCache:
    """Token ids of texts, through a tokenizer that sees each different piece once while it is kept.

    Arrow finds the different pieces of a column and puts their ids together, so Python handles each of them once, however
    often it comes.
    Added tokens, such as one that ends a text, can join or cut pieces; texts that hold one are encoded whole.
    Ids take 16 bits each where the vocabulary allows it, else 32.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = id_kind(self.tokenizer)
        self.between = self.ids_of(["\n"])[0]
        self.model = self.tokenizer.model
        some = [" Wörter", "words", " ǅ", " a"]
        self.by_model = self.word_ids(some) == self.ids_of(some)
        self.kept = Kept(lambda piece: self.ids_of([piece])[0], KEPT_PIECES)

    def ids_of(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words that are one unit each, straight from the tokenizer's model."""
        data = np.frombuffer("\n".join(words).encode(), np.uint8)
        units = _BYTE_CHARACTERS[data].tobytes().decode("utf-32-le").split(chr(_BYTE_CHARACTERS[0x0A]))
        found = [[t.id for t in self.model.tokenize(unit)] for unit in units]
        ends = np.cumsum([len(ids) for ids in found])
        return parts(np.array(list(chain.from_iterable(found)), self.kind), np.append(0, ends[:-1]), ends)

    def line_ids(self, lines: list[str]) -> list[bytes]:
        """The ids of runs without white space inside, encoded as lines of one text, which is cheaper than one by one."""
        found = np.frombuffer(self.ids_of(["\n".join(lines)])[0], self.kind)
        between = np.frombuffer(self.between, self.kind)
        ends = np.append(np.flatnonzero(np.isin(found, between)), len(found))
        if len(between) != 1 or len(ends) != len(lines):  # not a tokenizer that sets line ends apart
            return self.ids_of(lines)
        return parts(found, np.append(0, ends[:-1] + 1), ends)

    def learn(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """New pieces with their ids."""
        words, lines, others = [], [], []
        everything = "\n".join(pieces)
        added = [a for a in self.added if a in everything]
        for piece in pieces:
            if added and any(a in piece for a in added):
                others.append(piece)
            elif self.by_model and _WORD.fullmatch(piece):
                words.append(piece)
            else:
                (lines if _RUN.fullmatch(piece) else others).append(piece)
        for some, ids_of in ((words, self.word_ids), (lines, self.line_ids), (others, self.ids_of)):
            if some:
                yield from zip(some, ids_of(some))

    def ids_by_piece(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces, kept or new."""
        older = self.kept.older
        found = list(map(self.kept.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        fresh = {p: older[p] for i in missing if (p := pieces[i]) in older}
        new = [p for i in missing if (p := pieces[i]) not in fresh]
        for low in range(0, len(new), PIECES_PER_CALL):  # the tokenizer's results are far larger than the ids
            fresh.update(self.learn(new[low:low + PIECES_PER_CALL]))
        for i in missing:
            found[i] = fresh[pieces[i]]
            if len(pieces[i]) <= KEPT_LENGTH:
                self.kept.keep(pieces[i], found[i])
        return found

    def encode(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """Ids of each text, with those of ``end`` behind them; a null text is empty."""
        data, offsets = text_buffers(texts)
        starts, whole = piece_starts(data, offsets), data.tobytes()
        for a in self.added:
            if a.encode() in whole:
                holds = pc.match_substring(texts, a).fill_null(False).to_numpy(zero_copy_only=False)
                text = np.searchsorted(offsets, starts, "right") - 1
                starts = starts[~holds[text] | (starts == offsets[text])]
        bounds = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(whole)]).dictionary_encode()
        ids = pa.array([*self.ids_by_piece(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), end], pa.large_binary())
        first = np.searchsorted(starts, offsets)  # the first piece of each text
        order = np.insert(pieces.indices.to_numpy(), first[1:], len(ids) - 1)
        _, places, joined = ids.take(pa.array(order)).buffers()
        places = np.frombuffer(places, np.int64)[first + np.arange(len(first))]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(places), joined]).cast(pa.binary())


def id_kind(tokenizer) -> str:
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


@lru_cache(1)
def piece_cache(tokenizer_json: str) -> PieceCache:
    """One cache a worker process, which its later tasks find filled."""
    return PieceCache(tokenizer_json)


class FrequencyTable:
    """Scaled frequencies of the ids that occur; they sum to 2^SCALE_BITS and none is zero."""

    def __init__(self, counts: np.ndarray):
        total = 1 << SCALE_BITS
        seen = counts > 0
        if seen.sum() > total:
            raise ValueError(f"more than 2^{SCALE_BITS} different ids")
        scaled = np.where(seen, np.maximum(1, counts * (total / max(1, counts.sum()))).astype(np.int64), 0)
        while len(counts) and (off := total - int(scaled.sum())):  # spread the rest over the most frequent ids
            top = np.argsort(-scaled, kind="stable")[:max(1, min(abs(off), int((scaled > 1).sum())))]
            scaled[top] += np.sign(off)
        self.size = scaled.astype(np.uint64)
        self.start = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.id_at = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final states and 32-bit words of a block."""
        state = np.full(LANES, 1 << 31, np.uint64)
        words = []
        for low in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            row = ids[low:low + LANES]
            x, size = state[:len(row)], self.size[row]
            full = x >= size << np.uint64(63 - SCALE_BITS)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> np.uint64(32), x)
            times = x // size
            state[:len(row)] = (times << np.uint64(SCALE_BITS)) + (x - times * size) + self.start[row]
        return state, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)

    def decode(self, state: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """The ids of a block of ``n`` tokens."""
        ids, state, at = np.empty(n, np.uint32), state.copy(), 0
        for low in range(0, n, LANES):
            x = state[:min(LANES, n - low)]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            row = self.id_at[slot]
            ids[low:low + LANES] = row
            x = self.size[row] * (x >> np.uint64(SCALE_BITS)) + slot - self.start[row]
            short = np.flatnonzero(x < np.uint64(1 << 31))
            x[short] = x[short] << np.uint64(32) | words[at:at + len(short)]
            at += len(short)
            state[:len(x)] = x
        return ids


def tokenized(documents: DataFrame, tokenizer_text: str, id_column: str, text_column: str) -> DataFrame:
    """(id, ids) per document: the token ids of its whole text and the end id, as binary."""
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(tokenizer_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = piece_cache(tokenizer_json.value)
        end = np.array([END_ID], cache.kind).tobytes()
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch.column("id"), cache.encode(batch.column("text"), end)], ["id", "ids"])

    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, "id long, ids binary")


def count_ids(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: how often each id comes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
            counts = np.pad(counts, (0, max(0, len(more) - len(counts))))
            counts[:len(more)] += more
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["token", "n"])

    return run


BLOCK_SCHEMA = ("part int, before long, ids array<long>, lengths array<long>, states binary, words binary, checksum long")


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text") -> FrequencyTable:
    """Tokenize all documents and write their ids as blocks to ``path``; returns the shared table.

    The table's size is that of the vocabulary.  Blocks keep the ascending order of document ids, rows
    without an id first; a null text has the end id only.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_text = f.read()
    kind = id_kind(Tokenizer.from_str(tokenizer_text))
    rows = stored(tokenized(documents, tokenizer_text, id_column, text_column), "token-ids")
    counts = rows.mapInArrow(count_ids(kind), "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(counts.column("token").to_numpy(), counts.column("n").to_numpy()) if counts.num_rows else np.zeros(0)
    table = documents.sparkSession.sparkContext.broadcast(FrequencyTable(totals))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, size, width = TaskContext.get().partitionId(), 0, [], 0, np.dtype(kind).itemsize

        def block() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(ids for _, ids in held), kind).astype("<u4")
            states, words = table.value.encode(tokens)
            values = [part, before, [i for i, _ in held], [len(ids) // width for _, ids in held], states.tobytes(), words.tobytes(), zlib.crc32(tokens)]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int64()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)],
                                   ["part", "before", "ids", "lengths", "states", "words", "checksum"])

        for batch in batches:
            for doc, ids in zip(batch.column("id").to_pylist(), batch.column("ids")):
                held.append((doc, ids.as_py()))
                size += len(held[-1][1]) // width
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, held, size = before + size, [], 0
        if held:
            yield block()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "ids")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)
    return table.value


def read_token_files(spark: SparkSession, path: str, table: FrequencyTable, id_column: str = "doc_id") -> DataFrame:
    """Per document of the files: its id, ``start`` (tokens of all documents before it) and ``tokens`` (32-bit ids).

    A block whose checksum differs raises an error.
    """
    shared = spark.sparkContext.broadcast(table)
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).collect()
    starts, total = {}, 0
    for part, n in sorted(map(tuple, sizes)):  # one entry per write task
        starts[part], total = total, total + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in range(batch.num_rows):
                row = {name: batch.column(name)[b].as_py() for name in batch.schema.names}
                lengths = np.array(row["lengths"], np.int64)
                tokens = shared.value.decode(np.frombuffer(row["states"], np.uint64), np.frombuffer(row["words"], np.uint32), int(lengths.sum()))
                if zlib.crc32(tokens.tobytes()) != row["checksum"]:
                    raise ValueError(f"damaged block: part {row['part']}, token {row['before']}")
                ends = np.cumsum(lengths)
                yield pa.record_batch([pa.array(row["ids"], pa.int64()), pa.array(starts[row["part"]] + row["before"] + ends - lengths),
                                       binaries(np.split(tokens, ends[:-1]))], [id_column, "start", "tokens"])

    return files.mapInArrow(run, f"`{id_column}` long, start long, tokens binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    table = write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file)
    return read_token_files(spark, path, table).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
