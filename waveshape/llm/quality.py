"""Quality of documents, from statistics of their texts.

Statistics such as the share of capitals, signs, repeated words and repeated lines are
taken from every whole text.  Gradient-boosted trees, grown from histograms of
those statistics, tell good documents from bad ones.  The trees are then flattened
into arrays, so that a batch of documents goes down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveshape.llm.words import SPACED, Words, hash_words, mix, separators, text_buffer, text_slices
from waveshape.session import fresh_dir

STATISTICS = (
    "log_bytes", "log_words", "log_lines", "word_length", "line_length",
    "capitals", "small_letters", "digits", "signs", "beyond_ascii",
    "distinct_words", "commonest_word", "word_repeats", "distinct_pairs", "distinct_lines", "commonest_line", "byte_entropy",
)
_LINES = separators((0x0A, 0x0A))


def _kinds() -> np.ndarray:
    """0 to 4 for each byte: capital, small letter, digit, other visible ASCII, beyond ASCII; 5 for the rest."""
    kinds = np.full(256, 5)
    kinds[33:127] = 3
    kinds[65:91], kinds[97:123], kinds[48:58], kinds[128:] = 0, 1, 2, 4
    return kinds


_KINDS = _kinds()


def _variety(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, how many of its hashes differ, and how often the commonest occurs."""
    if not len(hashes):
        return np.zeros(n), np.zeros(n)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))))
    most = np.zeros(n)
    np.maximum.at(most, text[first], np.diff(np.append(first, len(hashes))))
    return np.bincount(text[first], minlength=n), most


def _owners(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.bounds) - 1), words.lengths())


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each whole text; null and empty texts have zeros."""
    data, starts = text_buffer(texts)
    n = len(starts) - 1
    sizes = np.diff(starts)
    counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(starts[:-1], starts[1:])]) if n else np.zeros((0, 256))
    kinds = np.stack([counts[:, _KINDS == k].sum(axis=1) for k in range(5)], axis=1)
    share = counts / np.maximum(1, sizes)[:, None]
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)
    words, lines = hash_words(texts, SPACED), hash_words(texts, _LINES)
    n_words, n_lines = words.lengths(), lines.lengths()
    owner = _owners(words)
    together = owner[1:] == owner[:-1]
    repeats = np.bincount(owner[1:][together & (words.hashes[1:] == words.hashes[:-1])], minlength=n)
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[together]
    distinct, commonest = _variety(words.hashes, owner, n)
    distinct_pairs, _ = _variety(pairs, owner[1:][together], n)
    distinct_lines, commonest_line = _variety(lines.hashes, _owners(lines), n)
    visible, per_word, per_line = np.maximum(1, kinds.sum(axis=1)), np.maximum(1, n_words), np.maximum(1, n_lines)
    return np.column_stack((
        np.log1p(sizes), np.log1p(n_words), np.log1p(n_lines), kinds.sum(axis=1) / per_word, np.log1p(n_words / per_line),
        kinds / visible[:, None],
        distinct / per_word, commonest / per_word, repeats / per_word, distinct_pairs / np.maximum(1, n_words - 1),
        distinct_lines / per_line, commonest_line / per_line, entropy,
    ))


def with_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``statistics`` of every row; ids may be null or repeat, and other columns are ignored."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                rows = text_statistics(part.column("text"))
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))], ["id", "statistics"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"id {kind}, statistics array<double>").withColumnRenamed("id", id_column)


@dataclass
class FlatTrees:
    """Trees as arrays with a row per tree; node i has the children 2i + 1 and 2i + 2.

    A value above the node's threshold goes to the second child.  Leaves above the last
    level send everything to their first child, which has the same value.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    depth: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each row of statistics."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(self.depth):
            above = rows[np.arange(len(rows))[:, None], self.features[trees, node]] > self.thresholds[trees, node]
            node = 2 * node + 1 + above
        return 1 / (1 + np.exp(-2 * self.values[trees, node].sum(axis=1)))


def flatten(model: GBTClassificationModel, spark: SparkSession) -> FlatTrees:
    """The trees of a fitted model, read from its saved form."""
    path = fresh_dir(spark, "quality-model")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    trees: list[dict] = [{} for _ in model.treeWeights]
    for node in nodes:
        trees[node.treeID][node.id] = node
    depth = model.getMaxDepth()
    shape = (len(trees), 2 ** (depth + 1) - 1)
    flat = FlatTrees(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape), depth)
    for t, (tree, weight) in enumerate(zip(trees, model.treeWeights)):
        places = {0: tree[0]}
        for i in range(shape[1]):
            node = places[i]
            flat.values[t, i] = weight * node.prediction
            if node.leftChild >= 0:
                flat.features[t, i], flat.thresholds[t, i] = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
                places[2 * i + 1], places[2 * i + 2] = tree[node.leftChild], tree[node.rightChild]
            else:
                places[2 * i + 1] = places[2 * i + 2] = node
    return flat


def learn_quality(
    labelled: DataFrame, label: str = "quality", sample: int = 50_000, trees: int = 15, depth: int = 4, seed: int = 1
) -> FlatTrees:
    """Trees that tell rows with the label 1 from others, by their ``statistics``.

    Learns from about ``sample`` rows, picked by a hash of all their columns; rows without
    a label are left out.  If all have the same label, every text gets the same
    score: the share of ones among the rows and two more, one of each kind.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(label).isNotNull()).select(
        "statistics", (F.col(label) == 1).cast("double").alias("label"), F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_003)).alias("place")
    )
    count, ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < ones < count:
        share = (ones + 1) / (count + 2)
        return FlatTrees(np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.full((1, 1), np.log(share / (1 - share)) / 2), 0)
    picked = rows.where(F.col("place") <= 1_000_003 * min(1.0, sample / count))
    picked = picked.select(array_to_vector("statistics").alias("features"), "label").coalesce(spark.sparkContext.defaultParallelism)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(picked)
    return flatten(model, spark)


def score_quality(measured: DataFrame, trees: FlatTrees) -> DataFrame:
    """Adds ``score``, from 0 to 1, to rows with ``statistics``: how likely their label is 1."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(trees.scores(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

    return measured.withColumn("score", score("statistics"))
