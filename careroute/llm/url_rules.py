"""URL filtering by glob rules, all simulated at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL ``.host/path``: ``*`` stands for any run of
characters without ``/``, ``**`` for any run.  The globs are packed side by side into
64-bit words, one bit per automaton state.  Reading one character moves all states of all
rules with a shift and two masks (Shift-And), for a whole batch of URLs at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroute.llm.common import prepare

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        if "*" in self.name:
            raise ValueError("a site rule is literal; use a glob for wildcards")
        return [f"*.{self.host}{self.path}**"] if self.path else [f"*.{self.host}", f"*.{self.host}/**"]


#: Words that hosts selling gambling, adult content, pills, loans or copied goods put in their names.
SPAM_HOST_WORDS = (
    "casino", "poker", "jackpot", "sportsbook", "bet365", "slots-online", "online-slots", "free-spins", "roulette",
    "porn", "xxx", "camgirl", "sexcam", "escort-service", "hentai", "adult-dating", "hookup",
    "viagra", "cialis", "levitra", "tramadol", "xanax", "online-pharmacy", "canadian-pharmacy", "diet-pills",
    "payday-loan", "fast-cash", "get-rich", "binary-options", "replica-watch", "fake-id", "essay-writing-service",
    "buy-followers", "free-backlinks",
)
#: Phrases that mark a page as spam on any host; single words would hit news and dictionaries.
SPAM_PATH_PHRASES = (
    "online-casino", "casino-bonus", "free-spins", "free-porn", "porn-video", "sex-cam", "buy-viagra", "cheap-viagra",
    "buy-cialis", "cheap-cialis", "buy-xanax", "buy-tramadol", "no-prescription", "payday-loan", "replica-watches",
    "buy-followers", "essay-writing-service",
)


def spam_globs(host_words: Sequence[str] = SPAM_HOST_WORDS, path_phrases: Sequence[str] = SPAM_PATH_PHRASES) -> list[str]:
    """Globs for hosts that contain one of the words and paths that contain one of the phrases."""
    return [g for w in host_words for g in (f"*{w}*", f"*{w}*/**")] + [f"*/**{p}**" for p in path_phrases]


class GlobAutomaton:
    """Simulates all ``globs`` on batches of strings."""

    #: State words held at a time, 32 MB; more strings than that are read in blocks.
    block_words = 1 << 22

    def __init__(self, globs: Sequence[str]):
        states: list[tuple[int | None, str]] = []  # (byte that enters the state, wildcard it can wait in)
        self.final: list[int] = []
        starts = []
        for glob in globs:
            starts.append(len(states))
            states.append((None, ""))
            data, i = glob.encode(), 0
            while i < len(data):
                if data[i : i + 1] == b"*":
                    run = 2 if data[i : i + 2] == b"**" else 1
                    states[-1] = (states[-1][0], "*" * max(run, len(states[-1][1])))
                    i += run
                else:
                    states.append((data[i], ""))
                    i += 1
            self.final.append(len(states) - 1)
        words = max(1, -(-len(states) // 64))
        self.enter = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        for k, (byte, wild) in enumerate(states):
            word, bit = k // 64, np.uint64(1 << (k % 64))
            if byte is not None:
                self.enter[byte, word] |= bit
            if wild:
                self.stay[:, word] |= bit
            if wild == "*":
                self.stay[ord("/"), word] &= ~bit
        for k in starts:
            self.start[k // 64] |= np.uint64(1 << (k % 64))

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """Boolean matrix (text, glob): does the whole text fit the glob?"""
        rows = max(1, self.block_words // len(self.start))
        return np.concatenate([self._match_block(texts[k : k + rows]) for k in range(0, max(1, len(texts)), rows)])

    def _match_block(self, texts: Sequence[str]) -> np.ndarray:
        data = [t.encode("utf-8", "replace") for t in texts]
        size = np.array([len(d) for d in data], np.int64)
        order = np.argsort(-size, kind="stable")
        flat = np.frombuffer(b"".join(data), np.uint8)
        at = (np.cumsum(size) - size)[order]
        falling = size[order]
        state = np.tile(self.start, (len(data), 1))
        one, top = np.uint64(1), np.uint64(63)
        live = len(data)
        for i in range(int(falling[0]) if live else 0):
            while falling[live - 1] <= i:
                live -= 1
            char, now = flat[at[:live] + i], state[:live]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:live] = (moved & self.enter[char]) | (now & self.stay[char])
        out = np.empty((len(data), len(self.final)), bool)
        for g, k in enumerate(self.final):
            out[order, g] = (state[:, k // 64] >> np.uint64(k % 64)) & one
        return out


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Sequence[SiteRule], spam: Sequence[str] | None = None, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (replacing columns of those names).

    The longest fitting site rule decides (ties: the longer host, then ``block``) and is named
    in ``rule``.  Where none fits, ``rule`` is null and a URL is blocked if one of the ``spam``
    globs fits it (by default those of ``spam_globs``), else allowed.  A null URL, or one without
    ``://``, has an empty host and path and is allowed.  Repeated rows stay, each with the same result.
    """
    prepare(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != "block", r.name))
    spam = spam_globs() if spam is None else list(spam)
    by_rule = [r.globs() for r in ranked] + ([spam] if spam else [])
    automaton = GlobAutomaton([g for globs in by_rule for g in globs])
    starts = np.cumsum([0, *map(len, by_rule)])[:-1]
    names = [r.name for r in ranked] + [None] * (2 if spam else 1)
    verdicts = [r.verdict for r in ranked] + (["block", "allow"] if spam else ["allow"])

    @F.pandas_udf("rule string, verdict string")
    def verdict_of(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        hits = automaton.match(("." + host + path).tolist())
        fits = np.ones((len(hits), len(verdicts)), bool)
        if by_rule:
            fits[:, :-1] = np.logical_or.reduceat(hits, starts, axis=1)
        first = fits.argmax(axis=1)
        return pd.DataFrame({"rule": [names[k] for k in first], "verdict": [verdicts[k] for k in first]})

    split = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = split.withColumn("rule", verdict_of("host", "path"))
    return judged.withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})
