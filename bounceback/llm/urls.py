"""URL classification by rules, falling back to link-based host reputation when no rule matches.

Trust propagates along links from trusted hosts, as personalised PageRank. Distrust propagates along
reversed links from blocked hosts to the hosts that link to them. Only DataFrame functions are used.
Edges are deduplicated per host pair, and adaptive query execution handles join skew from hub hosts.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName
from bounceback.operators.reshape import union_all
from bounceback.operators.skew import salted_join
from bounceback.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate advertising, gambling, adult and spam sites.
SUSPICIOUS_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation, including the threshold for blocking a host.

    Each seed starts with mass 1 and each host forwards the fraction ``damping`` of the mass it
    receives, so scores are comparable across graph sizes. Propagation stops once the total trust
    and total distrust propagated in an iteration are both below ``tolerance``. The truncation error
    of either score, summed over all hosts, is then below ``tolerance * damping / (1 - damping)``.
    The propagated mass decays by a factor of ``damping`` per iteration, so the iteration count is
    logarithmic in the number of seeds.
    """

    damping: float = 0.85
    threshold: float = 0.1
    tolerance: float = 1e-3

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "The damping must be from 0 to below 1 and the tolerance positive"
            )

    def judge_hosts(self, edges: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return ``trust``, ``distrust`` and ``verdict`` for each ``host`` reachable from a seed.

        Seeds have ``host`` and ``verdict`` columns and keep their verdict, with ``block`` taking
        precedence on conflict. Any other host is blocked if its distrust is at least the threshold
        and exceeds its trust.
        """
        is_blocked = F.max(F.col("verdict") == BLOCK).alias("is_distrust")
        valid_seeds = seeds.dropna(subset=["host", "verdict"])
        unique_seeds = materialize(valid_seeds.groupBy("host").agg(is_blocked))
        contributions = self._spread(edges, unique_seeds.withColumn("mass", F.lit(1.0)))
        distrust = F.when(F.col("is_distrust"), F.col("mass")).otherwise(0.0)
        scores = contributions.groupBy("host").agg(
            F.sum(F.col("mass") - distrust).alias("trust"),
            F.sum(distrust).alias("distrust"),
        )
        is_suspect = (F.col("distrust") >= self.threshold) & (
            F.col("distrust") > F.col("trust")
        )
        verdict = F.when(F.coalesce("is_distrust", is_suspect), BLOCK).otherwise(ALLOW)
        scored_hosts = scores.join(unique_seeds, "host", "left")
        return scored_hosts.select(
            "host", "trust", "distrust", verdict.alias("verdict")
        )

    def _spread(self, edges: DataFrame, frontier: DataFrame) -> DataFrame:
        """Return the mass each host receives in each iteration.

        Every iteration is materialized, so losing an executor recomputes only one of them.
        """
        transitions = materialize(edges).selectExpr(
            "stack(2, false, source, target, true, target, source) as (is_distrust, host, to)"
        )
        join_keys = ["is_distrust", "host"]
        out_degrees = materialize(transitions.groupBy(*join_keys).count())
        frontiers = [frontier]
        while True:
            frontier = materialize(
                frontier.join(out_degrees, join_keys)
                .join(transitions, join_keys)
                .groupBy("is_distrust", F.col("to").alias("host"))
                .agg(F.sum(self.damping * F.col("mass") / F.col("count")).alias("mass"))
            )
            frontiers.append(frontier)
            totals = frontier.groupBy("is_distrust").sum("mass").collect()
            if all(total < self.tolerance for _, total in totals):
                return union_all(frontiers)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct ``source`` and ``target`` host pairs of links, excluding self-loops."""
    targets = F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_PATTERN)))
    )
    links = pages.select(extract_host("url").alias("source"), targets.alias("target"))
    edges = links.withColumn("target", _ascii_lower(F.col("target")))
    return edges.where("source not in ('', target)").distinct()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    suspicious_words: Iterable[str] = SUSPICIOUS_WORDS,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and
    ``distrust``. The longest matching rule applies, with ties resolved to ``block``. If no rule
    matches, the host's verdict is used. A URL is allowed by default if it has no host or its host
    is unreachable from the seeds.

    In addition to the given ``seeds``, a host becomes a blocked seed if its name contains one of
    the ``suspicious_words`` or if rules block all its pages. Otherwise it becomes a trusted seed if
    a rule allows any of its pages.
    """
    parsed = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    rule_results = parsed.withColumn("fit", _longest_matching_rule(rules)).select(
        *parsed.columns, "fit.*"
    )
    derived_seeds = _derive_seeds(rule_results, suspicious_words)
    seeds = (
        derived_seeds
        if seeds is None
        else derived_seeds.union(seeds.select("host", "verdict"))
    )
    hosts = propagation.judge_hosts(build_host_edges(pages), seeds)
    hosts = materialize(hosts.withColumnRenamed("verdict", "host_verdict"))
    return salted_join(
        rule_results, hosts, ["host"], ["page_id", "path"], "left"
    ).select(
        *parsed.columns,
        "rule",
        F.coalesce("verdict", "host_verdict", F.lit(ALLOW)).alias("verdict"),
        *[F.coalesce(name, F.lit(0.0)).alias(name) for name in ("trust", "distrust")],
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule and its verdict as a struct, or null if none matches.

    Rules are inlined in the query plan, so keep them few and pass long host lists as seeds.
    """

    def match_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(
            host_matches & F.col("path").startswith(rule.path), F.struct(*fields)
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(match_rule, sorted_rules), no_match)


def _derive_seeds(
    rule_results: DataFrame, suspicious_words: Iterable[str]
) -> DataFrame:
    words = F.lit(list(suspicious_words)).cast("array<string>")
    is_blocked = F.arrays_overlap(F.split("host", "[^a-z]+"), words)
    is_blocked |= F.every(F.col("verdict").eqNullSafe(BLOCK))
    verdict = F.when(is_blocked, BLOCK).when(F.some(F.col("verdict") == ALLOW), ALLOW)
    return (
        rule_results.where("host != ''").groupBy("host").agg(verdict.alias("verdict"))
    )
