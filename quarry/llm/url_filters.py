"""Allowing and blocking web pages by rules over their addresses.

All rules are globs over ``host/path``.  They are packed side by side into one
bit-parallel automaton (Shift-And over words of 64 bits): a set bit says that
the characters read so far fit a glob up to that place.  One step per
character moves every rule of every address of a batch at once.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALLOW, BLOCK = "allow", "block"


@dataclasses.dataclass(frozen=True)
class UrlRule:
    """A verdict for the addresses that ``pattern`` fits.

    As a site rule, ``example.net/en/`` fits that host and its subdomains, where
    the path starts with ``/en/``.  As a glob, ``*`` stands for any characters
    and ``?`` for one; in the host, before the first ``/``, neither stands for ``/``.
    """

    verdict: str
    pattern: str

    def site_globs(self) -> list[str]:
        return [f"{self.pattern}*", f"*.{self.pattern}*"]


# Hosts that name gambling, adult content, medicine sales, advertising or spam.
UNWANTED_HOSTS = [
    UrlRule(BLOCK, f"*{word}*/*")
    for word in ["adult", "porn", "casino", "-bets", "poker", "pills", "viagra", "ads-", "adserver", "spam"]
]


class GlobAutomaton:
    """Finds, for each text, the first of several globs that fits it."""

    def __init__(self, globs: Sequence[str]):
        places, ends = 0, []
        enter: list[tuple[int, int | None, bool]] = []  # place, byte that leads to it (None: any), within the host
        stay: list[tuple[int, bool]] = []
        first = []
        for glob in globs:
            first.append(places)
            in_host = True
            for byte in glob.encode():
                if byte == ord("*"):
                    stay.append((places, in_host))
                    continue
                places += 1
                enter.append((places, None if byte == ord("?") else byte, in_host))
                in_host = in_host and byte != ord("/")
            ends.append(places)
            places += 1
        self.words = places // 64 + 1
        self.enter, self.stay = (np.zeros((256, self.words), np.uint64) for _ in range(2))
        for place, byte, in_host in enter:
            self._set(self.enter, place, byte, in_host)
        for place, in_host in stay:
            self._set(self.stay, place, None, in_host)
        self.first, self.last = (np.zeros(self.words, np.uint64) for _ in range(2))
        self.glob_at = np.zeros(64 * self.words, np.int64)
        for glob, (start, end) in enumerate(zip(first, ends)):
            self.first[start // 64] |= np.uint64(1 << start % 64)
            self.last[end // 64] |= np.uint64(1 << end % 64)
            self.glob_at[end] = glob

    @staticmethod
    def _set(masks: np.ndarray, place: int, byte: int | None, in_host: bool) -> None:
        bit = np.uint64(1 << place % 64)
        if byte is not None:
            masks[byte, place // 64] |= bit
            return
        masks[:, place // 64] |= bit
        if in_host:
            masks[ord("/"), place // 64] &= ~bit

    def first_fitting(self, texts: pa.Array) -> np.ndarray:
        """The number of the first glob that fits each text, or -1.  Texts are not null."""
        texts = texts.cast(pa.large_binary())
        starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        lengths = np.diff(starts)
        by_length = np.argsort(-lengths, kind="stable")  # texts that go on stand before those that have ended
        going = len(texts) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        begin, states = starts[by_length], np.tile(self.first, (len(texts), 1))
        for place, n in enumerate(going.tolist()):
            signs, before = data[begin[:n] + place], states[:n]
            moved = before << np.uint64(1)
            moved[:, 1:] |= before[:, :-1] >> np.uint64(63)
            states[:n] = (moved & self.enter[signs]) | (before & self.stay[signs])
        hits = states & self.last
        word = (hits != 0).argmax(axis=1)
        hit = hits[np.arange(len(texts)), word]
        lowest = np.log2((hit & (~hit + np.uint64(1))).astype(float), where=hit != 0, out=np.zeros(len(texts)))
        found = np.empty(len(texts), np.int64)
        found[by_length] = np.where(hit != 0, self.glob_at[64 * word + lowest.astype(np.int64)], -1)
        return found


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    site_rules: Sequence[UrlRule],
    globs: Sequence[UrlRule] = UNWANTED_HOSTS,
    otherwise: str = ALLOW,
) -> DataFrame:
    """Every page with its ``host``, ``path``, deciding ``rule`` and ``glob``, and ``verdict``.

    The longest site rule that fits decides; where none does, the longest
    fitting glob, and else ``otherwise``.  Of equally long ones a blocking one
    comes first.  Takes ``url``; all other columns stay, but for any that have
    the name of a new one.  A null address, or one without ``://``, has an empty
    host and path.  Repeated rows stay; an empty table gives no rows.
    """

    def ranked(rules: Sequence[UrlRule]) -> list[UrlRule]:
        return sorted(rules, key=lambda r: (-len(r.pattern), r.verdict != BLOCK, r.pattern))

    sites, others = ranked(site_rules), ranked(globs)
    rules = [rule for rule in sites for _ in range(2)] + others
    automaton = GlobAutomaton([glob for rule in sites for glob in rule.site_globs()] + [r.pattern for r in others])
    # The number -1, of no rule, takes the last entry.
    verdicts = pa.array([*(r.verdict for r in rules), otherwise])
    by_site = pa.array([*(r.pattern for r in rules[: 2 * len(sites)]), *[None] * (len(others) + 1)], pa.string())
    by_glob = pa.array([*[None] * (2 * len(sites)), *(r.pattern for r in others), None], pa.string())
    new = ["host", "path", "rule", "glob", "verdict"]
    kept = [c for c in pages.columns if c not in new]
    located = pages.select(*kept, url_host("url").alias("host"), url_path("url").alias("path"))
    schema = T.StructType([*located.schema.fields, *(T.StructField(name, T.StringType()) for name in new[2:])])

    def judged(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            address = pc.binary_join_element_wise(batch.column("host"), batch.column("path"), "")
            found = pa.array(automaton.first_fitting(address) % len(verdicts))
            columns = [*batch.columns, by_site.take(found), by_glob.take(found), verdicts.take(found)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return located.mapInArrow(judged, schema)
