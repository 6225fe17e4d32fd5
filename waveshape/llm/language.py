"""Language identification with string kernels.

Two texts are as similar as the number of n-grams (of several lengths) that
both contain, over the geometric mean of how many each has: the blended
spectrum kernel on presence.  A few landmark texts span a low-dimensional
space (Nyström), in which one ridge regression per language tells it from the
rest.  The kernel is linear in the presence of n-grams, so landmarks and
regression fold into one weight per n-gram and language, and whole batches of
texts are scored by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveshape.llm.words import text_buffer, text_slices

#: Language of texts that are null or have no letter.
UNDETERMINED = "und"
#: N-gram lengths in bytes, and the size of the table that they are hashed into.
LENGTHS, TABLE = (1, 2, 3, 4, 5), 1 << 15
_PIECE = 1 << 18
#: Bytes of text that are scored together.  Longer texts would hold almost every n-gram, so their pieces are scored and averaged.
SCORED_BYTES = 1 << 14


def _spaced() -> np.ndarray:
    """Bytes with everything but letters as a space; bytes beyond ASCII stay."""
    table = np.full(256, 32, np.uint32)
    table[97:123] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_BYTES = _spaced()


def presence(texts: pa.Array) -> np.ndarray:
    """Which hashed n-grams occur in each whole text: a row per text."""
    data, starts = text_buffer(pc.utf8_lower(texts))
    return _occurring(data, np.stack((starts[:-1], starts[1:]), axis=1))


def _occurring(data: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which hashed n-grams occur in each span of the bytes ``data``."""
    out = np.zeros((len(spans), TABLE), bool)
    shift = np.uint32(32 - (TABLE.bit_length() - 1))
    for row, (start, end) in zip(out, spans.tolist()):
        for at in range(start, end, _PIECE):
            letters = _BYTES[data[at : min(end, at + _PIECE + LENGTHS[-1] - 1)]]
            gram = letters
            for n in LENGTHS:
                if n > 1:
                    gram = gram[:-1] * np.uint32(0x01000193) + letters[n - 1 :]
                row[((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> shift] = True
    return out


def _normed(found: np.ndarray) -> np.ndarray:
    sizes = np.maximum(1, found.sum(axis=1, dtype=np.float32))
    found = found.astype(np.float32)
    found /= np.sqrt(sizes)[:, None]
    return found


@dataclass
class LanguageModel:
    """Languages, and for each a weight per hashed n-gram and a constant."""

    languages: list[str]
    weights: np.ndarray
    constants: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A column per language: the mean over all pieces of each text, weighted by their length."""
        data, starts = text_buffer(pc.utf8_lower(texts))
        sizes = np.diff(starts)
        counts = np.maximum(1, -(-sizes // SCORED_BYTES))
        owner = np.repeat(np.arange(len(sizes)), counts)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        cuts = np.stack([starts[:-1][owner] + sizes[owner] * k // counts[owner] for k in (part, part + 1)], axis=1)
        total = np.zeros((len(sizes), len(self.languages)))
        for at in range(0, len(owner), 64):
            found = _normed(_occurring(data, cuts[at : at + 64])) @ self.weights + self.constants
            share = np.diff(cuts[at : at + 64])[:, 0] / np.maximum(1, sizes[owner[at : at + 64]])
            np.add.at(total, owner[at : at + 64], found * np.where(counts[owner[at : at + 64]] > 1, share, 1)[:, None])
        return total


def fit(found: np.ndarray, languages: list[str], landmarks: int = 128, ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on labelled texts.

    ``found`` has the presence of n-grams in each text, as packed bits.  Rows
    are unpacked a block at a time, so memory grows with the bits alone.
    """
    names = sorted(set(languages))
    labels = np.array([names.index(x) for x in languages])
    order = np.argsort(np.argsort(np.random.default_rng(7).random(len(labels))))
    turn = np.empty(len(labels), int)  # landmarks take turns between the languages
    for k in range(len(names)):
        own = np.flatnonzero(labels == k)
        turn[own[np.argsort(order[own])]] = np.arange(len(own))
    chosen = _normed(np.unpackbits(found[np.lexsort((order, turn))[:landmarks]], axis=1))
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    basis = vectors[:, kept] / np.sqrt(values[kept])
    blocks = (_normed(np.unpackbits(found[start : start + 128], axis=1)) for start in range(0, len(found), 128))
    space = np.concatenate([texts @ chosen.T for texts in blocks]).astype(np.float64) @ basis
    weight = 1 / np.bincount(labels)[labels]
    weight /= weight.sum()
    targets = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    middle, level = weight @ space, weight @ targets
    centred = space - middle
    solved = np.linalg.solve(
        centred.T @ (centred * weight[:, None]) + ridge * values.max() / len(chosen) * np.eye(space.shape[1]) * 0.01,
        centred.T @ ((targets - level) * weight[:, None]),
    )
    return LanguageModel(names, (chosen.T @ (basis @ solved)).astype(np.float32), (level - middle @ solved).astype(np.float32))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            rows = np.packbits(presence(part.column("text")), axis=1)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "found"])


def learn_languages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", sample: int = 400
) -> LanguageModel:
    """A model of the non-null languages of ``documents``.

    Learns from about ``sample`` whole texts per language, picked by a hash of
    the id; only the presence of their n-grams reaches Spark's driver.  The
    number of languages is taken to be small.  Without labelled texts the model
    knows no language, and every text is ``UNDETERMINED``.
    """
    labelled = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    labelled = labelled.where(r"lang is not null and text rlike '\\p{L}'")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return LanguageModel([], np.zeros((TABLE, 0), np.float32), np.zeros(0, np.float32))
    share = F.create_map(*(F.lit(x) for row in counts for x in (row["lang"], min(1.0, sample / row["count"]))))
    picked = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * share[F.col("lang")])
    rows = picked.select("lang", "text").mapInArrow(_packed, "lang string, found binary").collect()
    if not rows:
        return LanguageModel([], np.zeros((TABLE, 0), np.float32), np.zeros(0, np.float32))
    rows.sort(key=lambda row: (row.lang, row.found))
    found = np.frombuffer(b"".join(bytes(r.found) for r in rows), np.uint8).reshape(len(rows), -1)
    return fit(found, [r.lang for r in rows])


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every whole text: the id column, ``lang_pred`` and ``score``.

    ``score`` is 1 if the regression is sure of the language and 0 at worst.
    Texts that are null or have no letter are ``UNDETERMINED`` with score 0.
    Rows are independent: ids may be null or repeat, and other columns are
    ignored.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                for start in range(0, part.num_rows, 64):
                    rows = part.slice(start, 64)
                    texts = rows.column("text")
                    scores = model.scores(texts) if model.languages else np.full((len(texts), 1), -1.0)
                    best = scores.argmax(axis=1)
                    sure = np.clip((1 + scores[np.arange(len(best)), best]) / 2, 0, 1)
                    lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("id"), pa.array(names[np.where(lettered & bool(model.languages), best, len(names) - 1)], pa.string()),
                         pa.array(np.where(lettered, sure, 0.0), pa.float64())],
                        ["id", "lang_pred", "score"],
                    )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
