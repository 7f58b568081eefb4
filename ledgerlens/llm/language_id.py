"""Language of whole texts by a small recurrent network over bytes that reads in both directions.

A text is read in windows of ``WINDOW`` bytes.  In each window one gated
recurrent unit runs forwards and one backwards; together they give every byte
a probability per language, and a document's probabilities are the mean over
all its bytes.  The network is trained with numpy by backpropagation through
time on a bounded sample of labelled documents, every byte being told the
language of its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.learning import held_out, sample_ids

WINDOW = 64
ROWS = 500  # texts that are held together
HIDDEN = 8
BATCH = 2048            # windows read side by side
PER_LANGUAGE = 1000     # documents of one language that are learned from, at most
WINDOWS_PER_TEXT = 8    # windows of one such document, drawn evenly from the whole text
STEPS, RATE = 250, 0.02
UNKNOWN = "und"


@dataclass
class Network:
    """Weights of both directions (``inputs`` by byte, ``state``, ``bias`` of the new state) and of the output."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _steps(x: np.ndarray, w: dict[str, np.ndarray], side: str, keep: list | None = None) -> np.ndarray:
    """States (time, hidden, batch) of one direction over byte windows ``x`` (time, batch).

    All steps write into the same few arrays, which is what makes whole
    corpora affordable; ``keep`` collects copies for the way back.
    """
    n, table, state, bias = HIDDEN, w[f"inputs_{side}"], w[f"state_{side}"], w[f"bias_{side}"]
    out = np.empty((len(x), n, x.shape[1]), np.float32)
    a, s = np.empty((2, 3 * n, x.shape[1]), np.float32)
    gates, new, h = a[:2 * n], s[2 * n:], np.zeros(out.shape[1:], np.float32)
    for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
        np.take(table, x[t], axis=1, out=a, mode="clip")
        np.matmul(state, h, out=s)
        gates += s[:2 * n]
        np.exp(np.negative(gates, out=gates), out=gates)
        np.reciprocal(np.add(gates, 1, out=gates), out=gates)
        new += bias
        inner = None if keep is None else new.copy()
        new *= gates[n:]
        np.tanh(np.add(new, a[2 * n:], out=new), out=new)
        if keep is not None:
            keep.append((t, h, gates[:n].copy(), gates[n:].copy(), inner, new.copy()))
        h = np.subtract(h, new, out=out[t])
        h *= gates[:n]
        h += new
    return out


def _labels(x: np.ndarray, w: dict[str, np.ndarray], keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities (time, language, batch) of every byte, and the states they come from."""
    notes = {side: [] for side in "fb"} if keep is None else keep
    h = np.concatenate([_steps(x, w, side, None if keep is None else notes[side]) for side in "fb"], axis=1)
    p = np.matmul(w["output"], h)  # states lie between -1 and 1, so the exponentials stay small
    np.exp(np.add(p, w["offset"], out=p), out=p)
    p /= p.sum(axis=1, keepdims=True)
    return p, h


def _gradients(x: np.ndarray, y: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
    notes, n = {"f": [], "b": []}, HIDDEN
    p, h = _labels(x, w, notes)
    p[:, y, np.arange(len(y))] -= 1
    p /= p.shape[0] * p.shape[2]
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["output"] = np.einsum("tcb,thb->ch", p, h)
    g["offset"] = p.sum(axis=(0, 2))[:, None]
    back = np.matmul(w["output"].T, p)
    for side, part in (("f", slice(0, n)), ("b", slice(n, 2 * n))):
        carried = np.zeros((n, x.shape[1]), np.float32)
        for t, before, update, reset, inner, new in reversed(notes[side]):
            d = carried + back[t, part]
            d_new = d * (1 - update) * (1 - new * new)
            d_gates = np.concatenate([d * (before - new) * update * (1 - update), d_new * inner * reset * (1 - reset)])
            d_state = np.concatenate([d_gates, d_new * reset])
            for k, row in enumerate(np.concatenate([d_gates, d_new])):
                g[f"inputs_{side}"][k] += np.bincount(x[t], row, 256)
            g[f"state_{side}"] += d_state @ before.T
            g[f"bias_{side}"] += (d_new * reset).sum(axis=1, keepdims=True)
            carried = d * update + w[f"state_{side}"].T @ d_state
    return g


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 5) -> Network:
    """Fit a network to byte windows (row, ``WINDOW``) and their language numbers, with Adam."""
    rng, n = np.random.default_rng(seed), HIDDEN
    shapes = {"output": (len(languages), 2 * n), "offset": (len(languages), 1)}
    for side in "fb":
        shapes |= {f"inputs_{side}": (3 * n, 256), f"state_{side}": (3 * n, n), f"bias_{side}": (n, 1)}
    w = {k: (rng.normal(size=s) * (0 if s[1] == 1 else 0.3)).astype(np.float32) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    of = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, STEPS + 1):
        rows = np.concatenate([rng.choice(r, 256 // len(of) + 1) for r in of])  # every language has its share
        g = _gradients(windows[rows].T.astype(np.intp), labels[rows], w)
        rate = RATE * (1 - step / (STEPS + 1))
        for k in w:
            mean[k] = 0.9 * mean[k] + 0.1 * g[k]
            square[k] = 0.99 * square[k] + 0.01 * g[k] ** 2
            w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return Network(languages, {k: v.astype(np.float32) for k, v in w.items()})


def _probabilities(texts: list[bytes], net: Network) -> np.ndarray:
    """Mean byte probabilities (text, language) of non-empty texts."""
    sizes = np.array([len(t) for t in texts])
    windows = -(-sizes // WINDOW)
    starts = np.concatenate([[0], np.cumsum(windows)])
    padded = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, windows))
    x = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
    real = np.full(len(x), WINDOW)
    real[starts[1:] - 1] -= windows * WINDOW - sizes
    sums = np.empty((len(x), len(net.languages)))
    for at in range(0, len(x), BATCH):
        p, _ = _labels(np.ascontiguousarray(x[at:at + BATCH].T, np.intp), net.weights)
        if (short := real[at:at + BATCH]).min() < WINDOW:
            p *= (np.arange(WINDOW)[:, None] < short)[:, None, :]
        sums[at:at + BATCH] = p.sum(axis=0).T
    return np.add.reduceat(sums, starts[:-1]) / sizes[:, None]


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Network | None:
    """A network trained on rows of ``docs`` that are not held out; None when no row has text and language."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        ~held_out("doc_id") & (F.length("text") > 0) & F.col("lang").isNotNull()
    )

    @F.arrow_udf("array<binary>")
    def drawn(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.cast(pa.binary()).to_pylist():
            places = np.unique(np.linspace(0, max(len(t) - WINDOW, 0), WINDOWS_PER_TEXT).astype(int))
            out.append([t[p:p + WINDOW].ljust(WINDOW, b"\0") for p in places])
        return pa.array(out, pa.list_(pa.binary()))

    chosen = F.broadcast(sample_ids(rows, "doc_id", "lang", PER_LANGUAGE).select("doc_id").distinct())
    sample = rows.join(chosen, "doc_id").select("doc_id", "lang", drawn("text").alias("windows")).toPandas()
    if not len(sample):
        return None
    sample = sample.sort_values(["doc_id", "lang"], kind="stable")
    languages = sorted(sample["lang"].unique())
    windows = np.frombuffer(b"".join(w for ws in sample["windows"] for w in ws), np.uint8).reshape(-1, WINDOW)
    labels = np.repeat([languages.index(x) for x in sample["lang"]], [len(ws) for ws in sample["windows"]])
    return train(windows, labels, languages)


def language(text: Column, net: Network | None) -> Column:
    """``struct(lang, score)`` of a text column; ``und`` and 0 for null texts and texts without a letter."""
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return none

    @F.arrow_udf("struct<lang:string,score:double>")
    def named(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            p = np.zeros((len(batch), len(net.languages)))
            for at in range(0, len(batch), ROWS):
                texts = batch.slice(at, ROWS).cast(pa.binary()).to_pylist()
                if some := [i for i, t in enumerate(texts) if t]:
                    p[[at + i for i in some]] = _probabilities([texts[i] for i in some], net)
            names = pa.array(net.languages).take(pa.array(p.argmax(1)))
            yield pa.StructArray.from_arrays([names.cast(pa.string()), pa.array(np.clip(p.max(1), 0, 1))], ["lang", "score"])

    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), named(text)).otherwise(none)


def identify(docs: DataFrame, net: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, held_out, lang_pred, score``.

    ``lang_pred`` is a learned language, or ``und`` for null texts, texts
    without a letter, and always when there was nothing to learn from.
    Repeated rows and null ids stay as they are, an empty table gives an
    empty result, and other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("doc_id"), language(F.col(text_col), net).alias("found")).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
