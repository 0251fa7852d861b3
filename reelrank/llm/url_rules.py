"""URL allow and block rules, all matched at once by a bit-parallel automaton.

Every rule becomes a glob over ``.host/path``.  The globs' states are packed
side by side into 64-bit words; one shift and two masks per character move
the states of all rules (Shift-And with self-loops for wildcards), for a
whole batch of URLs together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import U64, text_chunks


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.text}**"


class GlobSet:
    """Globs as one automaton: ``*`` is any run without a slash, ``**`` any run."""

    def __init__(self, globs: list[str]):
        literals, loops, self.start, self.final = [], [], [], []
        for glob in globs:
            self.start.append(len(literals))
            literals.append(None)
            loops.append(0)
            raw, k = glob.encode(), 0
            while k < len(raw):
                if raw[k:k + 1] == b"*":
                    stars = 2 if raw[k:k + 2] == b"**" else 1
                    loops[-1] = max(loops[-1], stars)
                    k += stars
                else:
                    literals.append(raw[k])
                    loops.append(0)
                    k += 1
            self.final.append(len(literals) - 1)
        self.words = -(-len(literals) // 64) if literals else 1
        self.step = np.zeros((256, self.words), U64)
        self.stay = np.zeros((256, self.words), U64)
        for state, (literal, loop) in enumerate(zip(literals, loops)):
            word, bit = state // 64, U64(1) << U64(state % 64)
            if literal is not None:
                self.step[literal, word] |= bit
            if loop:
                self.stay[:, word] |= bit
                if loop == 1:
                    self.stay[ord("/"), word] &= ~bit

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and glob, whether the glob matches the whole text."""
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        begin, length = offsets[:-1][order], length[order]
        states = np.zeros((len(order), self.words), U64)
        for s in self.start:
            states[:, s // 64] |= U64(1) << U64(s % 64)
        running = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        for k, n in enumerate(running):
            byte = data[begin[:n] + k]
            now = states[:n]
            moved = now << U64(1)
            moved[:, 1:] |= now[:, :-1] >> U64(63)
            states[:n] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.zeros((len(order), len(self.final)), bool)
        for g, f in enumerate(self.final):
            found[order, g] = (states[:, f // 64] >> U64(f % 64)) & U64(1) == 1
        return found


def host_and_path(url: str = "url") -> list:
    """Columns ``host`` (A-Z lower-cased) and ``path`` of a URL, both empty without one."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return [F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()).alias("host"),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path")]


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """The longest rule that fits each url, and its verdict.

    ``pages`` needs page_id and url; other columns are ignored and repeated
    rows stay.  The host is what follows the first ``://``; a null url, or
    one without it, has an empty host and path and fits no rule.  Of equally
    long rules the first listed wins.  Without a rule, ``rule`` is null and
    the verdict is ``default``.
    """
    automaton = GlobSet([r.glob for r in rules])
    by_length = sorted(range(len(rules)), key=lambda k: -len(rules[k].text))
    names = pa.array([rules[k].text for k in by_length] + [None], pa.string())
    verdicts = pa.array([rules[k].verdict for k in by_length] + [default], pa.string())

    def run(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_chunks(batch.column(3)):
                found = automaton.matches(data, offsets)[:, by_length]
                best = np.where(found.any(axis=1), found.argmax(axis=1) if len(rules) else 0, len(rules))
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], names.take(pa.array(best)), verdicts.take(pa.array(best))],
                    names=["page_id", "host", "path", "rule", "verdict"])

    parts = pages.select("page_id", *host_and_path("url"))
    return parts.select("*", F.concat(F.lit("."), "host", "path").alias("canonical")).mapInArrow(
        run, "page_id bigint, host string, path string, rule string, verdict string")
