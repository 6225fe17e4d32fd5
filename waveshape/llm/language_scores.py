"""Log-probabilities of texts under a smoothed n-gram model of the same corpus.

The model is a weighted backoff automaton.  Every n-gram seen in training is a
state.  From a state, an arc reads each word that followed there in training.
Where the next word never did, a failure arc, whose weight falls slowly with
the state's count, leads to the shorter context, down to single words.  An
arc's weight mixes the share of times that its word followed with what the
failure arc would give, so that all words together have probability 1.
Reading a text from left to right adds up log-probabilities.

The state after each word is just the longest known n-gram that ends there, so
the arcs are never stored: their weights come from the n-grams' counts, for all
positions of many texts at once, from the failure arcs of single words up.

The counts grow with the corpus and fit no single machine.  Documents are
therefore dealt into groups of bounded size.  Each group asks for the counts of
just the n-grams that it contains, and counts are summed by hash range.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveshape.llm.storage import stored
from waveshape.llm.words import SPACED, hash_words, mix

#: Bytes of text in a group of documents.
GROUP_BYTES = 4 << 20
#: Added to every word's count, one unseen word included.
ADDED = 0.1
#: Groups for each hash range of counts: ranges hold more n-grams than groups, so that fewer rows pass between them.
GROUPS_PER_RANGE = 2
_WORD = np.uint64(1 << 63)
_END = np.uint64(0x5851F42D4C957F2D)


def failure_weight(count: np.ndarray) -> np.ndarray:
    """Probability that a context seen ``count`` times leaves to the shorter one."""
    return np.where(count > 0, 0.9 * np.maximum(count, 1) ** -0.1, 1.0)


def key_bits(size: int) -> int:
    """Bits in the key of a longer n-gram of a corpus of ``size`` bytes: one in a million shares its key with another."""
    return max(40, min(60, int(size).bit_length() + 18))


def read_tokens(texts: pa.Array, order: int, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams that end at each position, for n from 1 to ``order``.

    Each text lies between two end marks; the first is only a context.  Also
    returns where each text begins.  Single words have 63 bits and the highest one
    set, longer n-grams ``bits``, and 0 stands for one that would begin before its text.
    """
    words = hash_words(texts, SPACED)
    starts = words.bounds + 2 * np.arange(len(words.bounds))
    tokens = np.full(starts[-1], _END)
    inner = np.ones(len(tokens), bool)
    inner[starts[:-1]] = inner[starts[1:] - 1] = False
    tokens[inner] = words.hashes
    place = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    keys, gram = [tokens | _WORD], tokens
    for n in range(2, order + 1):
        gram = np.concatenate((np.zeros(1, np.uint64), mix(gram[:-1] * np.uint64(3) + tokens[1:])))
        keys.append(np.where(place >= n - 1, gram >> np.uint64(64 - bits), np.uint64(0)))
    return keys, starts


def _ranges(keys: np.ndarray, ranges: int, bits: int) -> np.ndarray:
    """The hash range of each key: the first half of them for longer n-grams, the others for words."""
    word = keys >= _WORD
    high = np.where(word, (keys << np.uint64(1)) >> np.uint64(32), keys >> np.uint64(bits - 32))
    return (high * np.uint64(ranges) >> np.uint64(32)) + np.where(word, np.uint64(ranges), np.uint64(0))


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, in as few bytes each as the largest one needs."""
    steps = np.diff(keys)
    width = -(-int(steps.max()).bit_length() // 8) if len(steps) else 0
    return keys[:1].tobytes() + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    if not count:
        return np.empty(0, np.uint64)
    steps = np.zeros((count, 8), np.uint8)
    steps[0] = np.frombuffer(data, np.uint8, 8)
    if count > 1:
        rest = np.frombuffer(data, np.uint8, offset=8).reshape(count - 1, -1)
        steps[1:, : rest.shape[1]] = rest
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _planes(numbers: np.ndarray) -> bytes:
    """Compressed: all lowest bytes, then all second ones and so on, so small numbers take little room."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1)


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _distinct(keys: list[np.ndarray], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of all scored positions, the number of each, and which positions are scored."""
    scored = np.ones(starts[-1], bool)
    scored[starts[:-1]] = False
    found, number = np.unique(np.concatenate([k[scored] for k in keys]), return_inverse=True)
    return found, number, scored


def _asker(order: int, ranges: int, bits: int) -> Callable:
    def ask(group: pa.Table) -> pa.Table:
        """A row per hash range with the group's distinct n-grams and their counts in training texts."""
        keys, starts = read_tokens(group.column("text"), order, bits)
        found, number, scored = _distinct(keys, starts)
        training = np.repeat(group.column("training").to_numpy().astype(bool), np.diff(starts))[scored]
        counts = np.bincount(number[np.tile(training, order)], minlength=len(found)).astype("<u4")
        bounds = np.searchsorted(_ranges(found, ranges, bits), np.arange(2 * ranges + 1))
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        pa.default_memory_pool().release_unused()  # worker processes live on after their task
        return pa.table({
            "range": pa.array([k for k, _, _ in parts], pa.int32()),
            "part": pa.array([group.column("part")[0].as_py()] * len(parts), pa.int32()),
            "keys": pa.array([_packed(found[a:b]) for _, a, b in parts], pa.binary()),
            "counts": pa.array([_planes(counts[a:b]) for _, a, b in parts], pa.binary()),
        })

    return ask


def _answer(group: pa.Table) -> pa.Table:
    """Total counts for each asking group, and a row of the range's distinct words and their occurrences."""
    counts = [_from_planes(c.as_py(), "<u4") for c in group.column("counts")]
    keys = [_unpacked(k.as_py(), len(c)) for k, c in zip(group.column("keys"), counts)]
    found, number = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(number, np.concatenate(counts), len(found)).astype("<u8")
    words = totals[found >= _WORD]
    ends = np.cumsum([len(k) for k in keys])
    answers = [_planes(totals[number[e - len(k) : e]]) for e, k in zip(ends, keys)]
    n = len(answers)
    pa.default_memory_pool().release_unused()
    return pa.table({
        "range": pa.array([group.column("range")[0].as_py()] * (n + 1), pa.int32()),
        "part": pa.array([*group.column("part").to_pylist(), -1], pa.int32()),
        "totals": pa.array([*answers, None], pa.binary()),
        "words": pa.array([None] * n + [int((words > 0).sum())], pa.int64()),
        "tokens": pa.array([None] * n + [int(words.sum())], pa.int64()),
    })


def _scorer(order: int, bits: int, words: int, tokens: int) -> Callable:
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, starts = read_tokens(texts.column("text"), order, bits)
        found, number, scored = _distinct(keys, starts)
        ranked = answers.sort_by("range").column("totals")
        totals = np.concatenate([_from_planes(t.as_py(), "<u8") for t in ranked]).astype(np.float64)
        assert len(totals) == len(found)
        totals[found == 0] = 0
        seen = np.zeros((order, len(scored)))
        seen[:, scored] = totals[number].reshape(order, -1)
        seen[0, starts[:-1]] = totals[np.searchsorted(found, _END | _WORD)]  # texts begin behind an end mark
        base = (seen[0] + ADDED) / (tokens + ADDED * (words + 1))
        chance = base
        for n in range(1, order):
            context = np.concatenate(([0], seen[n - 1, :-1]))
            leave = failure_weight(context)
            chance = (1 - leave) * seen[n] / np.maximum(context, 1) + leave * chance  # an unseen n-gram leaves the failure arc alone
        total = lambda values: np.add.reduceat(np.where(scored, values, 0), starts[:-1])
        return pa.table({
            "id": texts.column("id"),
            "n_tokens": pa.array(np.diff(starts) - 1),
            "n_known": pa.array(total(seen[0] > 0).astype(np.int64)),
            "base_score": pa.array(total(np.log10(base))),
            "score": pa.array(total(np.log10(chance))),
        })

    return score


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", order: int = 3) -> DataFrame:
    """Log10-probabilities of all whole texts, learnt from the rows where ``training`` holds.

    Tokens are runs of anything but ASCII white space, with A-Z lower-cased,
    and one end per text.  Returns per row the id column, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (all training
    tokens), ``base_score`` (from smoothed counts of single tokens) and
    ``score`` (from the automaton of n-grams up to ``order``).

    A null text is empty and has its end alone.  A null ``training`` counts as
    false.  Ids may be null or repeat, and other columns are ignored.
    """
    rows = documents.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = max(1, -(-size // GROUP_BYTES))
    bits = key_bits(size)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int"))
    asked = rows.select("part", "text", "training").groupBy("part").applyInArrow(
        _asker(order, max(1, parts // GROUPS_PER_RANGE), bits), "range int, part int, keys binary, counts binary"
    )
    answers = stored(
        asked.groupBy("range").applyInArrow(_answer, "range int, part int, totals binary, words long, tokens long"), "ngram-counts"
    )
    words, tokens = answers.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    kind = rows.schema["id"].dataType.simpleString()
    scored = (
        rows.select("part", "id", "text").groupBy("part")
        .cogroup(answers.where("part >= 0").select("part", "range", "totals").groupBy("part"))
        .applyInArrow(_scorer(order, bits, words, tokens), f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    )
    return scored.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
