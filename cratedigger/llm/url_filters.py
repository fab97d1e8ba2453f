"""URL filters: many pattern rules, few of which are tried on any one url.

Each rule is indexed under one word (a run of letters and digits) that every url
it fits must hold: the one that occurs in the fewest urls. The words of a url
fetch its candidate rules, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host with a path (``example.com/en/``), which fits that
    host and its subdomains and every path that starts so; or, without a host,
    text anywhere in the address (``*/login``). A ``*`` inside a pattern stands
    for any text. With ``part``, the pattern is plain text that stands whole in the
    ``host``, between other characters than letters and digits, or is a whole step of
    the ``path``, whatever its case or file ending. Where several rules fit, the
    longest pattern wins."""

    pattern: str
    allow: bool = False
    part: str | None = None

    @property
    def regex(self) -> str:
        if self.part == "host":
            return rf"^[^/]*(?<![a-z0-9]){re.escape(self.pattern)}(?![a-z0-9])"
        if self.part == "path":
            return rf"(?i)^[^/]*/(?:.*/)?{re.escape(self.pattern)}(?:[/.;]|$)"
        body = ".*".join(re.escape(p) for p in self.pattern.lstrip("*").split("*"))
        return body if self.pattern.startswith("*") else rf"^[^/]*\.{body}"

    @property
    def words(self) -> list[str]:
        """Words that stand whole in every address the rule fits: those with a
        bound on both sides. The start of a host is one; an open end is none."""
        if self.part:
            return re.findall("[a-z0-9]+", self.pattern.lower())
        text = self.pattern.lower() if self.pattern.startswith("*") else f".{self.pattern.lower()}"
        return re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", text)


#: Words of hosts that hold adverts, trackers or sales talk instead of prose.
BLOCKED_HOST_WORDS = """
    baccarat bet bets betting bingo blackjack bookmaker bookmakers casino casinos gamble gambling jackpot jackpots
    lotto poker roulette slots sportsbet sportsbook sportsbooks wager wagering
    adult camgirl camgirls erotic erotica escort escorts fetish hentai milf nude nudes nsfw onlyfans porn porno pornhub
    sex sexcam sexcams sexy xhamster xnxx xvideos xxx
    adclick adnxs adserver adservers adservice ads adsense adsystem adtech advert adverts advertising adwords banners
    criteo doubleclick googleadservices googlesyndication outbrain popads popunder popup popups taboola
    beacon clicktrack google-analytics googletagmanager hotjar mixpanel pixel quantserve scorecardresearch telemetry
    tracker trackers tracking webstats
    ambien cialis drugstore levitra meds pharmacies pharmacy phentermine pill pills tramadol valium viagra xanax
    clickbait payday spam warez
""".split()

#: Longer names that hold such a word and mean something else.
ALLOWED_HOST_WORDS = """
    adult-education adult-learning adult-literacy anti-spam college-of-pharmacy school-of-pharmacy
    sex-ed sex-education
""".split()

#: Steps of paths that lead to accounts, shops' carts, adverts and trackers.
BLOCKED_PATH_STEPS = """
    account login log-in logout my-account password-reset register signin sign-in signup sign-up wp-admin wp-login
    basket cart checkout wishlist
    ads adserver adverts banners popup beacon pixel redirect track tracking
    cgi-bin
""".split()

GENERAL_RULES = (
    *(Rule(word, part="host") for word in BLOCKED_HOST_WORDS),
    *(Rule(word, allow=True, part="host") for word in ALLOWED_HOST_WORDS),
    *(Rule(step, part="path") for step in BLOCKED_PATH_STEPS),
)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _index(rules: Sequence[Rule], urls: DataFrame) -> tuple[dict[str, list[Rule]], list[Rule]]:
    """Rules by their rarest word, and those without one. The counts cover all
    urls, but only words of rules are counted, so there are no more than those."""
    wanted = {w for r in rules for w in r.words}
    words = F.explode(F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"))).alias("word")
    counts = dict(urls.select(words).where(F.col("word").isin(wanted)).groupBy("word").count().collect()) if wanted else {}
    index, rest = defaultdict(list), []
    for rule in sorted(rules, key=lambda r: -len(r.pattern)):
        if own := rule.words:
            index[min(own, key=lambda w: (counts.get(w, 0), w))].append(rule)
        else:
            rest.append(rule)
    return dict(index), rest


def filter_urls(pages: DataFrame, rules: Sequence[Rule], general: Sequence[Rule] = GENERAL_RULES) -> DataFrame:
    """Judge every url: page_id, host, path, rule and verdict (``allow`` or ``block``).

    ``rule`` is the longest of ``rules`` that fits. Where none does it is null, the
    longest of ``general`` decides, and a url that fits no rule at all is allowed.
    A null url, or one without ``://``, has an empty host and path and so fits no
    host rule. One row per input row; other columns of ``pages`` are not read.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    own, own_rest = _index(rules, urls)
    other, other_rest = _index(general, urls)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regexes = {r: re.compile(r.regex, re.S) for r in [*rules, *general]}

        def longest(address: str, words: set[str], index: dict[str, list[Rule]], rest: list[Rule]) -> Rule | None:
            candidates = [r for w in words if w in index for r in index[w]] + rest
            return max((r for r in candidates if regexes[r].search(address)), key=lambda r: (len(r.pattern), r.pattern), default=None)

        for batch in batches:
            found, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                address = f".{host}{path}"  # the dot lets a name match at the host's start too
                words = set(re.split("[^a-z0-9]+", address.lower()))
                rule = longest(address, words, own, own_rest)
                judge = rule or longest(address, words, other, other_rest)
                found.append(rule and rule.pattern)
                verdicts.append("allow" if judge is None or judge.allow else "block")
            columns = [*batch.columns, pa.array(found, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "rule", "verdict"])

    types = {"page_id": urls.schema["page_id"].dataType.simpleString()}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in ("page_id", "host", "path", "rule", "verdict"))
    return urls.mapInArrow(run, schema)
