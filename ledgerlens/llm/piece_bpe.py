"""SentencePiece BPE: whole texts to piece ids and back.

The ids of a text end, for each of its prefixes, in one certain last piece.  A
piece that ends at a place is the last one there if it may follow the last piece
of what lies before it: if merging the two pieces' characters by rank gives back
just these two.  From each place the encoder goes on with the longest piece that
an automaton finds there and that may follow.  Where none may, it steps back to
a shorter one and never comes to that place again.  This takes time in
proportion to the text, however long a stretch without spaces is.

Stretches that no piece reaches across are encoded apart, and frequent ones are
remembered.  Characters without a piece are written as bytes.
"""

from __future__ import annotations

import array
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS = 500             # texts whose ids are held together
REMEMBERED = 1 << 17   # words and stretches that are remembered, and a fourth of the pairs of pieces
LONG = 64              # characters from which on a word or stretch is not
SPACE = "▁"       # how pieces write a space


class Remembered(dict):
    """Values by short text, worked out when first asked for; ``forget`` drops those not asked for since the last time."""

    def __init__(self, work_out: Callable[[str], bytes]):
        self.work_out = work_out
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.earlier.get(key)
        if value is None:
            value = self.work_out(key)
        if len(key) < LONG:
            self[key] = value
        return value

    def forget(self) -> None:
        self.earlier = dict(self)
        self.clear()


class Pieces:
    """The pieces of a model, and the ids of texts as packed 32-bit integers."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        ids = range(lib.get_piece_size())
        self.ids = {lib.id_to_piece(i): i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        self.packed = {piece: array.array("i", [i]).tobytes() for piece, i in self.ids.items()}
        self.rank = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [i for i in ids if lib.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError("the model has no pieces for single bytes")
        self.found = ahocorasick.Automaton()
        for piece in self.ids:
            self.found.add_word(piece, piece)
        self.found.make_automaton()
        self.reach = max(map(len, self.ids))
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None) for p in self.ids}
        self.halves: dict[str, list[str] | None] = {}
        self.follows: dict[str, dict[str, bool]] = {}
        self.pairs = 0
        self.words = Remembered(self.of_word)  # asked for without the space before them
        self.stretches = Remembered(self.of_stretch)
        neighbours = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self.spaces_begin = all(a == SPACE or b != SPACE for a, b in neighbours)
        self.stretch = re.compile(self._stretch_pattern(neighbours))

    def _stretch_pattern(self, neighbours: set[tuple[str, str]]) -> str:
        """Stretches of text such that no piece reaches from one into the next."""
        known = {c for piece in self.ids for c in piece}
        opening = {c for c in known if not (c.isalpha() or c.isdecimal())}  # no piece has them after other characters
        while late := {b for a, b in neighbours if b in opening and a not in opening}:
            opening -= late
        opening.discard(SPACE)
        inner = re.escape("".join(known - opening - {SPACE}))
        opening = re.escape("".join(opening))
        if not self.spaces_begin:
            return f"[{SPACE}{opening}{inner}]+|[^{SPACE}{opening}{inner}]+"
        return f"{SPACE}*[{opening}]*[{inner}]+|{SPACE}*[{opening}]+|{SPACE}+|[^{SPACE}{opening}{inner}]+"

    def parts(self, piece: str) -> list[str] | None:
        """The two parts of which merging makes ``piece`` last, one for a character, none if merging never makes it."""
        if piece not in self.halves:
            parts = list(piece)
            while parts and len(parts) > 2:
                ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                at = ranks.index(min(ranks))
                parts[at:at + 2] = [parts[at] + parts[at + 1]] if ranks[at] < np.inf else []
                if ranks[at] == np.inf:
                    parts = None
            self.halves[piece] = parts
        return self.halves[piece]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces by rank, the leftmost first at equal ranks, gives these two.

        Merges are undone from the latest back; the two must not have had an
        earlier chance to merge across the border between them.
        """
        if self.parts(right) is None:
            return False
        if not left:
            return True
        until, border_first = np.inf, True
        while True:
            across = self.rank.get(left + right, np.inf)
            if across < until or border_first and across == until < np.inf:
                return False
            if len(left) == len(right) == 1:
                return True
            border_first = len(left) == 1 or len(right) > 1 and self.rank[right] >= self.rank[left]
            if border_first:
                until, right = self.rank[right], self.parts(right)[0]
            else:
                until, left = self.rank[left], self.parts(left)[1]

    def longest_at(self, stretch: str, at: int) -> str:
        return next(self.found.iter_long(stretch[at:at + self.reach]))[1]

    def pieces(self, stretch: str) -> list[str]:
        """The pieces of a stretch whose characters all have one."""
        # Of a long stretch the longest pieces are looked up one by one, so that they take no room.
        longest = {end + 1 - len(p): p for end, p in self.found.iter_long(stretch)} if len(stretch) <= LONG else {}
        out, at, before, follows = [], 0, "", self.follows
        dead = set()  # places from which no piece goes on
        piece = longest.get(0) or self.longest_at(stretch, 0)
        while True:
            if piece is None:
                dead.add(at)
                piece = out.pop()
                at -= len(piece)
                before = out[-1] if out else ""
            else:
                try:
                    fits = follows[before][piece]
                except KeyError:
                    fits = follows.setdefault(before, {})[piece] = self.may_follow(before, piece)
                    self.pairs += 1
                if fits and at + len(piece) not in dead:
                    out.append(piece)
                    before = piece
                    at += len(piece)
                    if at == len(stretch):
                        return out
                    piece = longest.get(at) or self.longest_at(stretch, at)
                    continue
            piece = self.shorter[piece]

    def of_stretch(self, stretch: str) -> bytes:
        if stretch[-1] in self.ids:
            return b"".join(map(self.packed.__getitem__, self.pieces(stretch)))
        return array.array("i", [self.bytes[b] for b in stretch.encode()]).tobytes()

    def of_word(self, word: str) -> bytes:
        return b"".join(map(self.stretches.__getitem__, self.stretch.findall(SPACE + word)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, packed as 32-bit integers."""
        for known in (self.words, self.stretches):
            if len(known) > REMEMBERED:
                known.forget()
        if self.pairs > 4 * REMEMBERED:
            self.follows.clear()
            self.pairs = 0
        text = self.library.normalize(text)
        if self.spaces_begin and text.startswith(SPACE) and SPACE * 2 not in text:
            return b"".join(map(self.words.__getitem__, text[1:].split(SPACE)))
        return b"".join(map(self.stretches.__getitem__, map(re.Match.group, self.stretch.finditer(text))))


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``; ``model`` is the content of a SentencePiece BPE model file.

    The ids are those of the sentencepiece library without begin or end ids.
    The model must have a piece for every byte.  Null and empty texts have no
    ids; repeated rows and null ids stay as they are, an empty table gives an
    empty result, and other columns are ignored.
    """

    kept = docs.sparkSession.sparkContext.broadcast({"model": model})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps its broadcast values, and with them the words it has met, from task to task.
        pieces = kept.value.get("pieces")
        if pieces is None:
            pieces = kept.value["pieces"] = Pieces(kept.value["model"])
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = [pieces.encode(t.as_py() or "") for t in part.column("text")]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode(ids: Column, model: bytes) -> Column:
    """The text that a column of id arrays stands for; null for null."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pa.array([library.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in batch], pa.string())

    return decoded(ids)


@F.arrow_udf(T.StringType())
def listed(ids: pa.Array) -> pa.Array:
    """Id arrays as decimal text joined by commas."""
    return pa.concat_arrays([pa.array([], pa.string()), *(
        pc.binary_join(pa.ListArray.from_arrays(part.offsets, part.values.cast(pa.string()), mask=part.is_null()), ",")
        for part in (pa.concat_arrays([ids.slice(at, ROWS)]) for at in range(0, len(ids), ROWS))
    )])
