"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed windows of UTF-8 bytes; the largest
response of each filter feeds a softmax over the languages. A filter on single
bytes is a sum of table entries, one per byte, so no embedding is multiplied.
The network is trained with numpy on labelled texts and then applied to every
window of every text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.textcodes import blocks, raw_bytes

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
UNKNOWN = "und"


class Network(NamedTuple):
    languages: list[str]
    tables: list[np.ndarray]  # per width: (width, 256, FILTERS)
    out: np.ndarray  # (len(WIDTHS) * FILTERS + 1, languages)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, padded with blanks; the text and the number of bytes of each."""
    data, offsets = raw_bytes(texts)
    sizes = np.diff(offsets)
    many = -(-sizes // WINDOW)
    first = np.cumsum(many) - many
    out = np.full(int(many.sum()) * WINDOW, 32, np.uint8)
    out[np.arange(len(data)) + np.repeat(first * WINDOW - offsets[:-1], sizes)] = data
    text = np.repeat(np.arange(len(sizes)), many)
    return out.reshape(-1, WINDOW), text, np.minimum(WINDOW, sizes[text] - (np.arange(len(text)) - first[text]) * WINDOW)


def train(texts: list[str], labels: list[str], *, steps: int = 400, seed: int = 1, rate: float = 0.004) -> Network:
    """Fit the network by Adam on 64 texts a step, cut at random places and lengths."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    weights = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights.append(np.zeros((len(WIDTHS) * FILTERS + 1, len(languages)), np.float32))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    column = np.arange(FILTERS)
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        rows = rng.integers(0, len(raw), 64)
        x = np.full((len(rows), WINDOW), 32, np.uint8)
        for i, row in enumerate(rows):
            size = min(len(raw[row]), int(rng.integers(16, WINDOW + 1)))
            at = int(rng.integers(0, len(raw[row]) - size + 1))
            x[i, :size] = raw[row][at:at + size]
        hidden, peaks = [np.ones((len(rows), 1), np.float32)], []
        for table in weights[:-1]:
            n = WINDOW - len(table) + 1
            response = sum(table[j][x[:, j:j + n]] for j in range(len(table)))
            peaks.append(response.argmax(axis=1))
            hidden.append(np.maximum(np.take_along_axis(response, peaks[-1][:, None], 1)[:, 0], 0))
        hidden = np.concatenate(hidden, axis=1)
        error = softmax(hidden @ weights[-1])
        error[np.arange(len(rows)), target[rows]] -= 1
        error /= len(rows)
        slopes = [np.zeros_like(w) for w in weights]
        slopes[-1] = hidden.T @ error
        back = (error @ weights[-1].T) * (hidden > 0)
        for k, (slope, peak) in enumerate(zip(slopes, peaks)):
            part = back[:, 1 + k * FILTERS:1 + (k + 1) * FILTERS]
            for j in range(len(slope)):
                np.add.at(slope[j], (np.take_along_axis(x, peak + j, 1), column[None]), part)
        for weight, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Network(languages, weights[:-1], weights[-1])


class Scorer:
    """Applies a network; responses to byte pairs are tabled once."""

    def __init__(self, network: Network) -> None:
        self.network = network
        self.terms = [[(j, (t[j][:, None] + t[j + 1][None]).reshape(-1, FILTERS) if j + 1 < len(t) else t[j])
                       for j in range(0, len(t), 2)] for t in network.tables]

    def shares(self, x: np.ndarray) -> np.ndarray:
        """Probability of each language, for every window."""
        out = np.ones((len(x), len(WIDTHS) * FILTERS + 1), np.float32)
        for at in range(0, len(x), 64):
            part = x[at:at + 64].astype(np.intp)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            for k, (width, terms) in enumerate(zip(WIDTHS, self.terms)):
                n = WINDOW - width + 1
                response = None
                for j, table in terms:
                    found = table.take((pairs if len(table) > 256 else part)[:, j:j + n], axis=0)
                    response = found if response is None else np.add(response, found, out=response)
                out[at:at + 64, 1 + k * FILTERS:1 + (k + 1) * FILTERS] = np.maximum(response.max(axis=1), 0)
        return softmax(out @ self.network.out)


def identify_language(docs: DataFrame, *, sample: int = 4000, least: int = 100, sample_chars: int = 2000, folds: int = 5) -> DataFrame:
    """Predict the language of every text.

    Learns from about ``sample`` labelled texts (``sample_chars`` characters
    from the middle of each), and from more of a language that would have fewer
    than ``least`` of them (all, if it has no more), among the documents whose CRC-32 of ``doc_id``, as
    text, does not divide by ``folds``; the others are held out. Returns the
    columns of ``docs`` with ``held_out``, ``lang_pred`` (a label seen in
    training) and ``score`` (0 to 1), the mean share of that language over all
    windows of the text.

    Texts that are null or without a letter get ``und`` and score 0, as do all
    where nothing is labelled. Rows without an id are neither held out nor
    learnt from. Repeated rows get equal results; columns of ``docs`` named
    like a result column are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("held_out", "lang_pred", "score")])
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    labelled = docs.filter((remainder != 0) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # As many rows as there are languages, which the network holds too.
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    total = max(sum(sizes.values()), 1)
    share = F.lit(sample / total)
    for name, size in sizes.items():
        if size * sample < least * total:
            share = F.when(F.col("lang") == name, min(1.0, least / size)).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    middle = F.greatest(F.lit(1), (F.length("text") / 2 - sample_chars / 2).cast("int"))
    rows = labelled.filter((draw < share) & F.col("text").rlike(r"\p{L}")).select(
        "doc_id", "lang", F.substr("text", middle, F.lit(sample_chars)).alias("text")).limit(2 * (sample + least * len(sizes))).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text, r.lang))
    network = train([r.text for r in rows], [r.lang for r in rows]) if rows else None

    def predict(batches):
        scorer = Scorer(network) if network else None
        letter = regex.compile(r"\p{L}")
        for batch in blocks(batches, "text", 1 << 20):
            texts = batch.column("text")
            told = np.array([bool(t and network and letter.search(t)) for t in texts.to_pylist()])
            names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if told.any():
                x, text, size = windows(texts)
                total = np.zeros((len(texts), len(network.languages)))
                np.add.at(total, text, scorer.shares(x) * size[:, None])
                total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
                names[told] = np.array(network.languages, object)[total.argmax(axis=1)][told]
                score[told] = np.clip(total.max(axis=1), 0, 1)[told]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score)],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    out = docs.withColumn("held_out", F.coalesce(remainder == 0, F.lit(False)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema)
    return out.mapInArrow(predict, f"{schema}, lang_pred string, score double")
