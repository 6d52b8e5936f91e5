"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A BPE model with byte fallback is compiled into three parts that are composed with each text:

- the normaliser maps a space to ``▁`` and puts one before the text;
- the lexicon maps strings to pieces, and a character that is no piece to the pieces of its bytes;
- the boundary weights: going from one piece to the next costs nothing where merging the two strings
  afresh gives the same two pieces, and is impossible elsewhere.

The shortest path through the composition (tropical semiring: weights add, the least sum wins) is the
segmentation of the model's merge rules, because a sequence is the merged one exactly if each of its
neighbours is.  No piece has a ``▁`` behind another character, so paths of words are independent and
are kept for the words that come again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.kept import Kept
from sensorwatch.llm.wordhash import slices
from sensorwatch.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20
KEPT_WORDS = 1 << 18
KEPT_BOUNDARIES = 1 << 17
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Words that no piece joins: parted by spaces, and between a letter or digit and a sentence mark unless a piece has the
    letter before a mark."""
    joined = {c for piece in pieces for c in re.findall("([^\\W_])[.,;:!?]", piece)}
    apart = f"(?<![{''.join(map(re.escape, sorted(joined)))}])" if joined else ""
    return re.compile(f"{SPACE}*[^\\W_]+{apart}(?=[.,;:!?])|{_WORDS.pattern}")


class PieceTransducer:
    """The compiled model: ``pieces`` gives id and score by string, ``byte_ids`` the id of each byte."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self._compile()

    def __reduce__(self):
        return PieceTransducer, (self.pieces, self.byte_ids)

    def _compile(self) -> None:
        self.lexicon: dict = {}  # a tree of characters; "" marks the end of a piece
        for piece in self.pieces:
            node = self.lexicon
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = True
        self.text_of = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()}
        self.text_of |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.words = word_pattern(self.pieces)
        self.kept_edges = Kept(self.edges, len(self.pieces) + 1)
        self.boundary = Kept(self.stays, KEPT_BOUNDARIES)
        self.word_ids = Kept(self._word_ids, KEPT_WORDS)

    @classmethod
    def from_file(cls, model_file: str) -> PieceTransducer:
        """Compile a SentencePiece BPE model whose normaliser changes spaces only."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize("ﬁ  Å ") != f"{SPACE}ﬁ{SPACE}{SPACE}Å{SPACE}":
            raise ValueError("only models with an identity normaliser and a leading space are supported")
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        bytes_ = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, bytes_)) or any(re.search(f"[^{SPACE}]{SPACE}", model.id_to_piece(i)) for i in plain):
            raise ValueError("only models with byte fallback and pieces within words are supported")
        return cls({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, bytes_)

    def merged(self, text: str, least: int = 1) -> list[str]:
        """The merge rules applied to a short string: the best pair first, the leftmost of equals, until ``least`` are left."""
        parts = list(text)
        while len(parts) > least:
            scores = [self.pieces.get(a + b, (0, -np.inf))[1] for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edges(self, piece: str) -> tuple[list[tuple[str, float]], ...]:
        """The strings that stand at the left and at the right edge of a piece while it is merged, each with the score of
        the merge that ends it.  Nothing if a merge has a better score than one of those it needs."""
        if len(piece) < 2:
            return [(piece, -np.inf)], [(piece, -np.inf)]
        score = self.pieces[piece][1]
        left, right = self.merged(piece, 2)
        if any(len(part) > 1 and self.pieces[part][1] <= score for part in (left, right)):
            return ()
        inner = self.kept_edges[left], self.kept_edges[right]
        if () in inner:
            return ()
        ended = lambda chain: [(part, max(end, score)) for part, end in chain] + [(piece, -np.inf)]
        return ended(inner[0][0]), ended(inner[1][1])

    def stays(self, pair: tuple[str, str]) -> bool:
        """Whether merging the two pieces' text afresh gives the same two: no merge across the border comes before
        those that end the strings beside it."""
        one, two = self.kept_edges[pair[0]], self.kept_edges[pair[1]]
        if not one or not two:
            return self.merged("".join(pair)) == [*pair]
        pieces = self.pieces
        for left, left_end in one[1]:
            for right, right_end in two[0]:
                found = pieces.get(left + right)
                if found is not None and found[1] > left_end and found[1] >= right_end:  # the leftmost of equals comes first
                    return False
        return True

    def path(self, word: str) -> list[str]:
        """The strings along the shortest path of one word.

        All possible paths weigh nothing, so the first one that reaches the end is the shortest.  Longer pieces are
        tried first.  At most one string can end a possible path at each place, so a place that led nowhere is
        not entered again.
        """
        if word.startswith(SPACE * 2):  # pieces for runs of spaces have equal scores, which the boundaries don't order
            return self.merged(word)
        boundary, lexicon, n = self.boundary, self.lexicon, len(word)
        parts, tries, dead, start, options = [], [], set(), 0, None
        while start < n:
            if options is None:  # where pieces from here on end, the nearest first
                node, options = lexicon, []
                for end in range(start, n):
                    node = node.get(word[end])
                    if node is None:
                        break
                    if "" in node:
                        options.append(end + 1)
                if not options or options[0] > start + 1:  # a character that is no piece stands for itself
                    options.insert(0, start + 1)
            while options:
                end = options.pop()
                part = word[start:end]
                if end not in dead and (not start or boundary[parts[-1], part]):
                    parts.append(part)
                    tries.append(options)
                    start, options = end, None
                    break
            else:
                dead.add(start)
                start -= len(parts.pop())
                options = tries.pop()
        return parts

    def _word_ids(self, word: str) -> bytes:
        ids = []
        for part in self.path(word):
            ids += [self.pieces[part][0]] if part in self.pieces else [self.byte_ids[b] for b in part.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Piece ids of a text as 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.word_ids.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: bytes) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        text = b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, np.int32).tolist()))
        return text.decode(errors="replace")[1:]


def encode_pieces(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``ids`` (array of piece ids), ``n_ids``, and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back; it does unless the text itself
    holds the character that stands for a space.  A null or empty text has no ids.  Repeated rows are
    encoded each; other columns are not read.  ``model_file`` is read by the driver alone.
    """
    model = documents.sparkSession.sparkContext.broadcast(PieceTransducer.from_file(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = [model.value.encode(t) for t in texts]
            sizes = np.array([len(i) // 4 for i in ids], np.int64)
            places = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            restored = [model.value.decode(i) == t for i, t in zip(ids, texts)]
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(places, values), pa.array(sizes),
                                   pa.array(restored)], [id_column, "ids", "n_ids", "restored"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"`{id_column}` long, ids array<int>, n_ids long, restored boolean")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document; the model defaults to the one in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_pieces(read_table(spark, data_dir, "documents"), model_file)
