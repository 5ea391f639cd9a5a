"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The model file is compiled into a transducer: its normaliser rewrites spaces and
adds the leading one, its pieces are arcs from their text to their id, and a
character without a piece goes through its bytes.  A text is composed with it, and
the shortest path in the tropical semiring (least sum of weights) is its encoding.

In a unigram model an arc weighs what its piece costs.  A byte-pair model merges
pieces by rank instead.  Its result is the one path on which every two neighbours
could stand side by side after all merges; an arc that may not follow the last one
weighs infinity.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.tables import table_path

SPACE = "▁"
#: Encoded words, and pairs of pieces, that a task remembers at most.
_REMEMBERED, _REMEMBERED_PAIRS = 500_000, 1_500_000
#: Weight of a character that only its bytes can spell.
_NO_PIECE = 1e3
_UNIGRAM, _PAIRS = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) fields of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at:at + size]
            at += size


class PieceTransducer:
    """Encodes and decodes texts with the vocabulary of a SentencePiece model file."""

    def __init__(self, model: bytes) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = dict(_fields(model))
        self.kind = dict(_fields(spec[2])).get(3, _UNIGRAM)
        rules = dict(_fields(spec.get(3, b"")))
        if rules.get(2) or rules.get(4, 1) or not rules.get(5, 1):
            raise ValueError("only models that keep characters and white space as they are can be compiled")
        self.leading_space = bool(rules.get(3, 1))
        self.texts: dict[int, bytes] = {}
        self.arcs: dict[str, tuple[int, float]] = {}
        self.bytes: list[int] = [pieces.unk_id()] * 256
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
                self.texts[i] = b""
            else:
                self.arcs[piece] = (i, -pieces.get_score(i))
                self.texts[i] = piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, self.arcs))
        self._halves: dict[str, tuple[str, str] | None] = {}
        self._neighbours: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        self.codes = {p: np.int32(i).tobytes() for p, (i, _) in self.arcs.items()}
        # Pieces that merging can make, by state number; 0 is the start and any other character.
        merged = [p for p in self.arcs if len(p) == 1 or self._last_merge(p)] if self.kind == _PAIRS else []
        self.states = {p: k for k, p in enumerate(merged, 1)}
        # The longest piece that begins with these three characters.
        self.reach: dict[str, int] = {}
        for piece in merged:
            self.reach[piece[:3]] = max(len(piece), self.reach.get(piece[:3], 2))
        # Text between possible piece boundaries: no piece has a space after another character.
        inner = any(SPACE in p.lstrip(SPACE) for p in self.arcs)
        self._parts = re.compile("(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _rank(self, piece: str) -> float:
        return self.arcs[piece][1]

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that the piece's own text merges into last; None for a character."""
        if piece not in self._halves:
            parts = list(piece)
            while len(parts) > 2:
                ranks = [(self.arcs[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.arcs]
                if not ranks:
                    break
                i = min(ranks)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._halves[piece] = tuple(parts) if len(parts) == 2 else None
        return self._halves[piece]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves the boundary between two pieces as it is.

        Merges are undone from the latest one back.  The boundary would have gone if
        the pieces beside it, at any time, made a piece that ranks before the merge
        which took one of them away; of equal ranks the left merge comes first.
        """
        until = (float("inf"), 0)
        while True:
            joined = self.arcs.get(left + right)
            if joined and (joined[1], 1) < until:
                return False
            a, b = self._halves.get(left), self._halves.get(right)
            if not a and not b:
                return True
            if a and (not b or self._rank(left) > self._rank(right)):
                until, left = min(until, (self._rank(left), 0)), a[1]
            else:
                until, right = min(until, (self._rank(right), 2)), b[0]

    def _cheapest_pieces(self, text: str) -> list[str]:
        """Least sum of weights in a unigram model: the best way to each position in turn."""
        best: list[tuple[float, str]] = [(0.0, "")] + [(float("inf"), "")] * len(text)
        for at in range(len(text)):
            for end in range(at + 1, min(len(text), at + self.longest) + 1):
                piece = text[at:end]
                weight = self.arcs[piece][1] if piece in self.arcs else _NO_PIECE if end == at + 1 else None
                if weight is not None and best[at][0] + weight < best[end][0]:
                    best[end] = (best[at][0] + weight, piece)
        pieces, at = [], len(text)
        while at:
            pieces.append(best[at][1])
            at -= len(pieces[-1])
        return pieces[::-1]

    def _merged_pieces(self, text: str) -> list[str]:
        """The path of finite weight in a byte-pair model.

        All its arcs weigh nothing, so the search goes depth first, long pieces
        first, and remembers the states (position, last piece) that lead nowhere.
        """
        reach, states, neighbours, dead = self.reach, self.states, self._neighbours, set()
        pieces, at, n, last = [], 0, len(text), 0
        lasts, sizes = [], [min(n, reach.get(text[:3], 2))]
        while at < n:
            size = sizes[-1]
            while size:
                piece = text[at:at + size]
                state = states.get(piece)
                if state is None and size == 1:
                    state = 0
                if state is not None:
                    allowed = neighbours.get(last << 32 | state) if last and state else True
                    if allowed is None:
                        allowed = self._may_follow(pieces[-1], piece)
                        if len(neighbours) >= _REMEMBERED_PAIRS:
                            neighbours.clear()
                        neighbours[last << 32 | state] = allowed
                    if allowed and not (dead and (at + len(piece), state) in dead):
                        break
                size -= 1
            sizes[-1] = size - 1
            if size:
                at += len(piece)
                pieces.append(piece)
                lasts.append(last)
                last = state
                sizes.append(min(n - at, reach.get(text[at:at + 3], 2)))
            else:
                dead.add((at, last))
                sizes.pop()
                at -= len(pieces.pop())
                last = lasts.pop()
        return pieces

    def _shortest_path(self, text: str) -> bytes:
        """Ids on the path of least weight through the text composed with the transducer."""
        pieces = self._merged_pieces(text) if self.kind == _PAIRS else self._cheapest_pieces(text)
        return b"".join([self.codes.get(p) or np.array([self.bytes[b] for b in p.encode()], np.int32).tobytes()
                         for p in pieces])

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of the whole text; none for an empty or null one."""
        if not text:
            return np.zeros(0, np.int32)
        text = (SPACE if self.leading_space else "") + text.replace(" ", SPACE)
        known, ids = self._known, []
        for part in self._parts.findall(text):
            found = known.get(part)
            if found is None:
                if len(known) >= _REMEMBERED:
                    known.clear()
                found = self._shortest_path(part)
                if len(part) < 64:
                    known[part] = found
            ids.append(found)
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids came from."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.leading_space and text.startswith(" ") else text


_compiled: dict[bytes, PieceTransducer] = {}


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    if model not in _compiled:
        _compiled.clear()
        _compiled[model] = PieceTransducer(model)
    transducer = _compiled[model]
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            texts = part.column(1).to_pylist()
            ids = [transducer.encode(t) for t in texts]
            same = [transducer.decode(i) == (t or "") for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(i) for i in ids], pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                ["doc_id", "n_pieces", "pieces", "round_trip"])


def encoded_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_pieces, pieces, round_trip) for every document.

    ``pieces`` holds the ids of the whole text, and ``round_trip`` says whether they
    decode to it again.  Empty and null texts have no pieces.  The model file is read
    where this is called and goes to the tasks with the code.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    return documents.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, model=model),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_pieces long, pieces array<int>, round_trip boolean")


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids; the model defaults to the one in ``TOKENIZER_DIR``."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return encoded_texts(documents, model_file or default_model_file())
