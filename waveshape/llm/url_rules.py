"""Allow and block rules for URLs, matched by one bit-parallel automaton.

Every rule is a glob: ``*`` stands for any run of characters, and in block
rules ``^`` for a word boundary.  The literals
of all globs are laid side by side as bits of a few 64-bit words.  A step
reads one character and advances every glob at once by a shift and two masks
(Shift-And).  URLs of a batch advance together, so a step is a handful of
array operations whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveshape.llm.words import text_buffer

#: Ends the host within the matched string, so that no wildcard for host names reaches into a path.
HOST_END = "\0"
#: What ``^`` stands for, besides the start of the string: ASCII signs, but not the host's end.
_BOUNDARY = [b for b in range(1, 128) if not chr(b).isalnum()]


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        return [f"{prefix}{self.host}{HOST_END}{self.path}*" for prefix in ("", "*.")]


@dataclass(frozen=True)
class BlockRule:
    """A term that blocks an address if its ``part`` (``host`` or ``path``) holds it and none of the ``spared`` terms.

    ``^`` in a term is a word boundary: a sign, or either end of a host.  Case
    makes no difference.
    """

    category: str
    part: str
    term: str
    spared: tuple[str, ...] = ()

    def globs(self, term: str) -> list[str]:
        ends = [term[:-1], f"{term}*"] if term.endswith("^") else [f"{term}*"]
        if self.part == "host":
            return [f"*{end}{HOST_END}*" for end in ends]
        return [f"*{HOST_END}*{end}" for end in ends]


class GlobAutomaton:
    """Globs packed in words of 64 bits; bit j of a glob says that its first j literals are matched."""

    def __init__(self, globs: Sequence[str], loose: Sequence[str] = ()):
        """``loose`` globs come after the others, ignore ASCII case and know ``^``."""
        literals = [[part.encode() for part in glob.split("*")] for glob in (*globs, *loose)]
        sizes = [sum(map(len, parts)) + 1 for parts in literals]
        self.words = max(1, -(-sum(sizes) // 64))
        bits = self.words * 64
        steps, stays = np.zeros((256, bits), bool), np.zeros(bits, bool)
        start, self.ends = np.zeros(bits, bool), np.empty(len(literals), np.int64)
        at = 0
        for k, parts in enumerate(literals):
            start[at] = True
            if k >= len(globs) and parts[0] == b"" and parts[1:] and parts[1].startswith(b"^"):
                start[at + 1] = True  # the string's start is a boundary too
            for n, part in enumerate(parts):
                if n:
                    stays[at] = True
                for byte in part:
                    at += 1
                    steps[byte, at] = True
                    if k >= len(globs):
                        steps[_BOUNDARY if byte == ord("^") else [*bytes([byte]).lower(), *bytes([byte]).upper()], at] = True
            self.ends[k] = at
            at += 1
        pack = lambda table: np.packbits(table, axis=-1, bitorder="little").view("<u8")
        self.steps, self.stays, self.start = pack(steps), pack(stays), pack(start)

    def match(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which globs match each whole string: a row per string, a column per glob."""
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = starts[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        for t in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -t, "left"))
            live = state[:n]
            moved = live << np.uint64(1)
            moved[:, 1:] |= live[:, :-1] >> np.uint64(63)
            moved &= self.steps[data[begins[:n] + t]]
            state[:n] = moved | (live & self.stays)
        out = np.empty((len(order), len(self.ends)), bool)
        out[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
        return out


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _judge(rules: Sequence[UrlRule], blocked: Sequence[BlockRule]) -> Callable:
    loose, listed_at = [], []
    for rule in blocked:
        bounds = [2 * len(rules) + len(loose)]
        for terms in ((rule.term,), rule.spared):
            loose += [glob for term in terms for glob in rule.globs(term)]
            bounds.append(2 * len(rules) + len(loose))
        listed_at.append(bounds)
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs()], loose)
    order = sorted(range(len(rules)), key=lambda k: len(rules[k].name))
    names = np.array([rule.name for rule in rules] + [None], object)
    verdicts = np.array([rule.verdict for rule in rules] + [None], object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = automaton.match(*text_buffer(batch.column("address")))
            chosen = np.full(batch.num_rows, len(rules))
            for k in order:  # the longest rule is set last
                chosen[found[:, 2 * k] | found[:, 2 * k + 1]] = k
            listed = np.zeros(batch.num_rows, bool)
            for term, spared, end in listed_at:
                listed |= found[:, term:spared].any(axis=1) & ~found[:, spared:end].any(axis=1)
            verdict = np.where(chosen < len(rules), verdicts[chosen], np.where(listed, "block", "allow"))
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "address"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[chosen], pa.string()), pa.array(verdict, pa.string())],
                ["id", "host", "path", "rule", "verdict"],
            )

    return judge


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked: Sequence[BlockRule] = (),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """The verdict on each URL: the id column, ``host, path, rule, verdict``.

    The longest rule that fits decides (of equally long ones, the last
    given) and is named in ``rule``.  Where none fits, a URL is blocked if any
    ``blocked`` rule holds for its host or path, and allowed otherwise.  A URL that is null or has no ``://`` has an
    empty host and path.  Rows are independent: ids may be null or repeat, and
    other columns are ignored.
    """
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    plain = lambda part: F.translate(part, HOST_END, "\x01")
    rows = pages.select(
        F.col(id_column).alias("id"), host.alias("host"), path.alias("path"),
        F.concat(plain(host), F.lit(HOST_END), plain(path)).alias("address"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    judged = rows.mapInArrow(_judge(rules, blocked), f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_column)
