"""Blocks or allows pages by their URL: stated site rules first, mined ones for the rest."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
LEAST_SUPPORT = 0.001  # share of the labelled URLs that a combination must cover
LEAST_CONFIDENCE = 0.9  # share of those URLs that carry the rule's verdict


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


@dataclass(frozen=True)
class TokenRule:
    """A verdict for URLs that hold all of some tokens."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def url_part(url: Column, group: int) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)\??([^#]*)", group)
    return F.coalesce(found, F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    return F.translate(url_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What stands between the host and ``?``, ``#`` or the end."""
    return url_part(url, 2)


def stated_rule(host: Column, path: Column, rules: list[SiteRule]) -> Column:
    """``rule`` (host and path) and ``verdict`` of the longest rule that fits, or NULL."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule.host, rule.path))
    fitting = [F.when(rule.fits(host, path), F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))) for rule in longest_first]
    return F.coalesce(*fitting)


def url_tokens(url: Column) -> Column:
    """One token for each part that a URL has.

    The parts are its top domain, site, host, first folder, file type and
    query parameters. At most six tokens keep the combinations of a URL to 64.
    """
    host, path = host_of(url), path_of(url)
    names = F.array_join(F.array_sort(F.regexp_extract_all(url_part(url, 3), F.lit(r"(?:^|&)([^=&]+)"), F.lit(1))), "&")
    parts = {
        "top": F.substring_index(host, ".", -1),
        "site": F.substring_index(host, ".", -2),
        "host": host,
        "folder": F.regexp_extract(path, r"^/([^/]+)/", 1),
        "type": F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1)),
        "query": names,
    }
    tokens = [F.when(part != "", F.concat(F.lit(f"{name}:"), part)) for name, part in parts.items()]
    return F.array_compact(F.array(*tokens))


def mine_rules(labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE) -> list[TokenRule]:
    """Token combinations that tell the verdict of labelled URLs, by parallel FP-growth.

    ``labelled`` has ``url`` and ``verdict``; rows with a NULL in either are
    left out. A URL has at most 64 combinations of tokens, so at most
    64 / ``least_support`` of them can reach that support: this bounds the
    list, whatever the number of URLs. No labelled rows give no rules.
    """
    verdict = F.concat(F.lit("verdict:"), F.col("verdict"))
    known = labelled.where("url IS NOT NULL AND verdict IS NOT NULL").select(F.array_append(url_tokens(F.col("url")), verdict).alias("items"))
    if known.isEmpty():
        return []
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(known)
    told = model.associationRules.where(F.element_at("consequent", 1).startswith("verdict:"))
    return [TokenRule(frozenset(row["antecedent"]), row["consequent"][0].removeprefix("verdict:"), row["confidence"], row["support"]) for row in told.collect()]


def inverted_index(rules: list[TokenRule]) -> dict[str, list[TokenRule]]:
    """Each rule under its rarest token, so that common tokens have short lists."""
    used: dict[str, int] = defaultdict(int)
    for rule in rules:
        for token in rule.tokens:
            used[token] += 1
    index: dict[str, list[TokenRule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda token: (used[token], token))].append(rule)
    return dict(index)


def mined_verdict(url: Column, rules: list[TokenRule], otherwise: str = ALLOW) -> Column:
    """The verdict of the surest rule that matches a URL, or ``otherwise``.

    Of equally sure rules the one with more support counts, then the one with
    more tokens, then ``block``.
    """
    index = inverted_index(rules)

    @F.pandas_udf("string")
    def judge(urls: pd.Series) -> pd.Series:
        verdicts = []
        for tokens in urls:
            held = frozenset(tokens)
            fitting = [rule for token in held for rule in index.get(token, ()) if rule.tokens <= held]
            best = max(fitting, key=lambda rule: (rule.confidence, rule.support, len(rule.tokens), rule.verdict), default=None)
            verdicts.append(best.verdict if best else otherwise)
        return pd.Series(verdicts, dtype="object")

    return judge(url_tokens(url))


def judge_urls(pages: DataFrame, rules: list[SiteRule], labelled: DataFrame | None = None, url_column: str = "url") -> DataFrame:
    """Each page with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest stated rule that fits a URL decides. All others are judged by
    rules mined from ``labelled`` URLs; by default those are the pages that a
    stated rule has judged. A URL that no rule matches is allowed, and so is a
    NULL one or one without ``://``; these have an empty host and path. Input
    columns named like the four new ones are replaced.
    """
    url = F.col(url_column)
    new = {"host": host_of(url), "path": path_of(url)}
    stated = stated_rule(new["host"], new["path"], rules)
    if labelled is None:
        labelled = pages.select(url.alias("url"), stated["verdict"].alias("verdict"))
    mined = mined_verdict(F.coalesce(url, F.lit("")), mine_rules(labelled))
    return pages.withColumns(new | {"rule": stated["rule"], "verdict": F.coalesce(stated["verdict"], mined)})
