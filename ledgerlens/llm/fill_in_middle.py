"""Texts rearranged for learning to fill in a missing middle, and put back exactly.

A text is cut at two line ends into prefix, middle and suffix.  Each part gets a
sentinel in front of it, in place, and then two neighbouring blocks change
places: middle and suffix (form ``psm``), or prefix with middle and suffix (form
``spm``).  Neighbouring blocks change places by three reversals: each block by
itself, then both together.  The same exchange the other way round restores the
text, after which the sentinels are taken out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ROWS = 1000  # texts that are held together


def exchange(text: bytearray, start: int, between: int, end: int) -> None:
    """Let ``text[start:between]`` and ``text[between:end]`` change places."""
    x = np.frombuffer(text, np.uint8)
    for a, b in ((start, between), (between, end), (start, end)):
        x[a:b] = x[a:b][::-1]


def cut_points(text: bytes) -> np.ndarray:
    """Places where a text may be cut: its start, every line's end and its own end."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    last = [] if not text or text.endswith(b"\n") else [len(text)]
    return np.concatenate([[0], ends, last]).astype(np.int64)


def draws(doc_id, seed: int) -> list[int]:
    """Four numbers that depend on nothing but the document's id (none: empty) and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def rearranged(text: bytes, doc_id, seed: int, percent: int, percent_spm: int) -> tuple[int, str, bytes, int | None, int | None]:
    """Lines, form, output, and characters of the prefix and of the middle."""
    cuts, (one, two, plain, order) = cut_points(text), draws(doc_id, seed)
    n = len(cuts) - 1
    if not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)) or plain % 100 >= percent:
        return n, "plain", text, None, None
    p, m = (int(cuts[i]) for i in sorted((one % (n + 1), two % (n + 1))))
    out = bytearray(text)
    for at, sentinel in ((m, SUFFIX), (p, MIDDLE), (0, PREFIX)):
        out[at:at] = sentinel
    middle, suffix = p + len(PREFIX), m + len(PREFIX + MIDDLE)
    form = "spm" if order % 100 < percent_spm else "psm"
    exchange(out, 0 if form == "spm" else middle, suffix, len(out))
    return n, form, bytes(out), len(text[:p].decode(errors="replace")), len(text[p:m].decode(errors="replace"))


def restored(output: bytes, form: str) -> bytes:
    """The text that ``rearranged`` was given."""
    if form == "plain":
        return output
    text = bytearray(output)
    start, between = (0, text.index(PREFIX)) if form == "spm" else (text.index(SUFFIX), text.index(MIDDLE))
    exchange(text, start, between, len(text))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = text.index(sentinel)
        del text[at:at + len(sentinel)]
    return bytes(text)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, percent_spm: int = 50, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n`` (lines), ``form, text`` (rearranged), ``prefix_chars, middle_chars``.

    ``percent`` of the texts are rearranged, ``percent_spm`` of these with the
    suffix first; ids decide, so reruns agree and rows that share an id are cut
    by the same draws.  Empty texts (null ones count as empty) and texts that
    hold a sentinel stay as they are, form ``plain``, without part lengths.  An
    empty table gives an empty result; other columns are ignored.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                rows = [rearranged(t.as_py() or b"", i.as_py(), seed, percent, percent_spm)
                        for i, t in zip(part.column("doc_id"), part.column("text").cast(pa.binary()))]
                n, form, text, prefix, middle = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(text, pa.binary()).view(pa.string()),
                     pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())],
                    ["doc_id", "n", "form", "text", "prefix_chars", "middle_chars"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(parts, f"doc_id {kind}, n long, form string, text string, prefix_chars long, middle_chars long")


@F.arrow_udf(T.StringType())
def _restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.binary()), forms)
    return pa.array([restored(t.as_py(), f.as_py()) if t.is_valid and f.is_valid else None for t, f in rows], pa.binary()).view(pa.string())


def restore(text: str | Column, form: str | Column) -> Column:
    """The original of a rearranged text, from its text and form alone; null for null."""
    return _restored(text, form)
