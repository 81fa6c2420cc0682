"""Language identification with a string kernel.

Two texts are as similar as the letter n-grams of several lengths that both
contain, whatever their number: a blended-spectrum presence kernel.  Landmark
texts stand for all others (Nyström), and kernel ridge regression separates
each language from the rest.

A text meets the landmarks only through its n-grams, so after training the
landmarks' n-grams and weights fold into one matrix of n-grams by languages.
Scoring a batch of texts is one product with that matrix.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.texts import CODES, add_columns, mix, utf8

# N-grams are hashed into this many features.
FEATURES = 1 << 14
LENGTHS = (1, 2, 3, 4)
UNKNOWN = "und"
# A long text holds nearly all features, whatever its language.  So texts are
# scored in pieces of at most this many bytes.
PIECE = 4096


def pieces(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts evenly: where each piece begins (one more entry than pieces),
    and the index of its text."""
    lengths = np.diff(begins)
    parts = np.maximum(1, -(-lengths // PIECE))
    text = np.repeat(np.arange(len(lengths)), parts)
    part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(begins[text] + lengths[text] * part // parts[text], begins[-1]), text


def presence(flat: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A row of 0 and 1 per text: which n-grams of its UTF-8 bytes it holds.
    ``begins`` says where each text begins in ``flat``, and where the last ends.
    Digits, punctuation and blanks count as one blank; A-Z equals a-z."""
    codes = CODES.copy()
    codes[[b for b in range(128) if not chr(b).isalpha()]] = CODES[32]
    codes[65:91] = codes[97:123]
    code = codes[flat]
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    rows = np.zeros((len(begins) - 1, FEATURES), np.float32)
    gram = np.zeros(len(code), np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        n = len(code) - length + 1
        if n <= 0:
            break
        gram = mix(gram[:n] * np.uint64(3) + code[length - 1 :])
        if length in LENGTHS:
            inside = text[:n] == text[length - 1 :]
            rows[text[:n][inside], (gram[inside] % np.uint64(FEATURES)).astype(np.int64)] = 1
    return rows


def normalised(rows: np.ndarray) -> np.ndarray:
    """So that the kernel of a text with itself is 1."""
    return rows / np.sqrt(np.maximum(np.square(rows).sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features by languages
    offset: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, a probability: the mean over the text's pieces,
        weighted by the n-grams that each holds."""
        flat, begins = utf8(texts)
        borders, text = pieces(begins)
        total, weight = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 1))
        # A bounded number of pieces at a time, as each needs a row of features.
        for lo in range(0, len(text), 256):
            some = borders[lo : lo + 257]
            rows = presence(flat[some[0] : some[-1]], some - some[0])
            values = (normalised(rows) @ self.weights + self.offset) * 8
            values = np.exp(values - values.max(axis=1, keepdims=True))
            held = rows.sum(axis=1, keepdims=True)
            np.add.at(total, text[lo : lo + 256], held * values / values.sum(axis=1, keepdims=True))
            np.add.at(weight, text[lo : lo + 256], held)
        return total / np.maximum(weight, 1)


def fit(rows: np.ndarray, labels: list[str], landmarks: int = 300, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression of each language against the rest."""
    languages = sorted(set(labels))
    rows = normalised(rows)
    points = rows[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
    # Nyström: features whose products approximate the kernel.
    values, vectors = np.linalg.eigh((points @ points.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    near = (rows @ points.T) @ whiten
    wanted = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    # Each language counts as much as all others together.
    share = np.array([labels.count(x) for x in labels], float)
    weight = (1 / share / len(languages))[:, None]
    mean = (weight * near).sum(axis=0)
    offset = (weight * wanted).sum(axis=0)
    near -= mean
    solved = np.linalg.solve(near.T @ (weight * near) + ridge * np.eye(near.shape[1]), near.T @ (weight * (wanted - offset)))
    return LanguageModel(languages, (points.T @ (whiten @ solved)).astype(np.float32), (offset - mean @ solved).astype(np.float32))


def train(docs: DataFrame, per_language: int = 500, seed: int = 7) -> LanguageModel | None:
    """Fit on at most about ``per_language`` documents of each language, chosen
    by a hash of their id and text.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows with NULL in ``text`` or ``lang``
    are left out.  Of each text all pieces count: a feature is the share of pieces that
    hold an n-gram.  These shares, of fixed size per document, reach the driver.  Without labelled rows there is no model.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    place = F.xxhash64(F.lit(seed), "doc_id", "text") / F.lit(2.0**64) + 0.5
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])

    def pack(batch: pa.RecordBatch) -> dict:
        flat, begins = utf8(batch.column("text"))
        borders, text = pieces(begins)
        shares = []
        for of_text in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1):
            held = np.zeros(FEATURES)
            for some in np.split(of_text, range(256, len(of_text), 256)):
                edges = borders[some[0] : some[-1] + 2]
                held += presence(flat[edges[0] : edges[-1]], edges - edges[0]).sum(axis=0)
            shares.append(zlib.compress(np.ceil(255 * held / len(of_text)).astype(np.uint8).tobytes(), 1))
        return {"grams": shares}

    chosen = add_columns(labelled.withColumn("place", place).where(F.col("place") < shares[F.col("lang")]), "grams binary", pack, keep=["lang", "place"])
    sample = chosen.toPandas().sort_values(["place", "lang"])
    if sample.empty:  # tiny inputs may miss every threshold
        sample = add_columns(labelled.withColumn("place", place), "grams binary", pack, keep=["lang", "place"]).limit(per_language).toPandas()
    rows = np.stack([np.frombuffer(zlib.decompress(x), np.uint8) for x in sample["grams"]]).astype(np.float32) / 255
    return fit(rows, sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from ``text`` alone.

    A text that is NULL or has no letter, or any text without a model, is
    ``und`` with score 0.  Columns with the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict:
        model, known = shared.value, batch.column("_letters").to_numpy(zero_copy_only=False)
        if model is None:
            return {"lang_pred": [UNKNOWN] * len(known), "score": [0.0] * len(known)}
        scores = model.scores(batch.column("text"))
        best = scores.argmax(axis=1)
        return {
            "lang_pred": [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
            "score": np.where(known, scores[np.arange(len(best)), best], 0.0).astype(float).tolist(),
        }

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kept = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score")]
    return add_columns(docs.withColumn("_letters", letters), "lang_pred string, score double", predict, keep=kept).select(*kept, "lang_pred", "score")
