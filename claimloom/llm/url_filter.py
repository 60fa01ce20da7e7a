"""URL filtering with allow/block site rules, falling back to weighted keyword matching.

A single Aho-Corasick pass finds all vocabulary terms in a URL. Matches inside a longer word are
ignored, which avoids false positives such as Essex and Scunthorpe. Any strict term blocks the URL.
Soft terms block it only when the weights of the distinct matched terms sum to at least 1.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import as_text, make_text_udf, with_struct_fields

ALLOW, BLOCK = "allow", "block"

# Terms that are enough on their own to flag adult, gambling, pharma spam and piracy sites.
STRICT_TERMS = (
    *("porn", "porno", "pornhub", "xxx", "xvideos", "hentai", "camgirls", "sexcam"),
    *("onlinecasino", "viagra", "cialis", "warez", "keygen"),
)
# Weighted terms common on those sites, link farms and trackers, plus co-occurring marketing terms.
SOFT_TERMS = {
    **dict.fromkeys(
        ("adult", "sex", "sexy", "nude", "escort", "escorts", "nsfw", "erotic"), 0.7
    ),
    **dict.fromkeys(
        ("casino", "poker", "slots", "bet", "bets", "betting", "jackpot"), 0.7
    ),
    **dict.fromkeys(
        ("pills", "steroids", "payday", "replica", "torrent", "crack"), 0.7
    ),
    **dict.fromkeys(("spam", "ads", "adserver", "backlinks", "popunder"), 0.7),
    **dict.fromkeys(
        ("free", "cheap", "buy", "win", "bonus", "hot", "girls", "cams", "x"), 0.3
    ),
    **dict.fromkeys(("loans", "farm", "track", "tracker", "click"), 0.3),
}

_TERM_MATCHES_TYPE = pa.struct(
    {
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    strict_terms: Sequence[str] = STRICT_TERMS,
    soft_terms: Mapping[str, float] = SOFT_TERMS,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the matched terms for each `url`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, `rule`
    is null and the verdict comes from `strict_terms`, `soft_terms` and their `soft_weight`. Terms
    are matched against the whole URL, percent-decoded and lowercased. A URL that is null or lacks
    `://` gets an empty host and path, and null URLs are allowed. Does not shuffle.
    """
    if not all(0 < weight < 1 for weight in soft_terms.values()):
        raise ValueError("a soft term weighs more than 0 and less than 1")
    weights = {term.lower(): weight for term, weight in soft_terms.items()}
    weights |= {term.lower(): None for term in strict_terms}
    find_terms_udf = make_text_udf(
        partial(_find_terms, weights),
        "strict_terms array<string>, soft_terms array<string>, soft_weight double",
    )
    host, path = (
        F.regexp_extract(as_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = with_struct_fields(pages, F.struct(host.alias("host"), path.alias("path")))

    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    blocked_by_terms = (F.size("strict_terms") > 0) | (F.col("soft_weight") >= 1)
    verdict = F.coalesce(rule.verdict, F.when(blocked_by_terms, BLOCK).otherwise(ALLOW))
    decision = F.struct(rule.rule.alias("rule"), verdict.alias("verdict"))
    return with_struct_fields(
        with_struct_fields(parsed, find_terms_udf("url")), decision
    )


def _longest_matching_rule(
    rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    )
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in ranked
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )


def _find_terms(weights: Mapping[str, float | None], urls: pa.Array) -> pa.Array:
    automaton = ahocorasick.Automaton()
    for term in weights:
        automaton.add_word(term, term)
    automaton.make_automaton()
    matches = []
    for url in urls.to_pylist():
        terms = (
            sorted(_match_whole_terms(automaton, unquote(url).lower()))
            if len(automaton)
            else []
        )
        soft = [term for term in terms if weights[term] is not None]
        strict = [term for term in terms if weights[term] is None]
        matches.append((strict, soft, round(sum(weights[term] for term in soft), 9)))
    return pa.array(matches, _TERM_MATCHES_TYPE)


def _match_whole_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    """Return terms that form a whole word, alone or concatenated as in `freecasinobonus`."""
    matches = [
        (last + 1 - len(term), last + 1, term) for last, term in automaton.iter(url)
    ]
    # Matches are sorted by end offset, so one pass each way finds those chained to a word boundary.
    left_anchored, right_anchored = set(), set()
    for start, end, _ in matches:
        if start in left_anchored or not url[start - 1 : start].isalpha():
            left_anchored |= {start, end}
    for start, end, _ in reversed(matches):
        if end in right_anchored or not url[end : end + 1].isalpha():
            right_anchored |= {start, end}
    return {
        term
        for start, end, term in matches
        if start in left_anchored and end in right_anchored
    }
