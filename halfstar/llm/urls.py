"""URL filtering by explicit rules, falling back to trust propagation over the host link graph.

Trust is personalised PageRank from trusted hosts along outgoing links (TrustRank; Gyongyi et al.,
2004). Distrust propagates backwards from blocked hosts to the hosts that link to them (Anti-Trust
Rank; Krishnan and Raj, 2006). A host therefore cannot gain trust through its outgoing links, or
lose it through incoming ones.

A host and its parent domain are also linked in both directions, since they share responsibility.
This propagates a verdict to hosts with the same owner even if no page links to them. A domain
divides the score it propagates among its subdomains, so one host has little effect in a large one.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.page_rank import EDGES_PER_PARTITION, personalised_page_rank
from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
# Comments and scripts are matched only to skip them; the capture group is the link's host.
LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)??href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)
# Matches hostnames with at most 253 characters and at least three labels, excluding IP addresses.
SUBDOMAIN_PATTERN = r"\A(?=.{1,253}\z)(?:[^.]++\.){2,}+[^.0-9][^.]*+\z"

DAMPING = 0.85
TOLERANCE = 1e-3
MIN_DISTRUST = 0.015


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains, matched by ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host to get its graph node name."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::[0-9]*)?\z", "")


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id, host, path`` with the longest matching ``rule`` and ``verdict``, or nulls."""
    host, path = (
        F.regexp_extract(F.col("url").cast("string"), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    best_match = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict == BLOCK, rule.name)
    ):
        matches_host = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        outcome = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        best_match = F.when(
            matches_host & F.col("path").startswith(rule.path), outcome
        ).otherwise(best_match)
    urls = urls.fillna("", ["host", "path"])
    return urls.withColumns({name: best_match[name] for name in ("rule", "verdict")})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``source, target`` host pairs from anchor tags, excluding self-links."""
    source = _normalize_host(
        _ascii_lower(
            F.regexp_extract(F.col("url").cast("string"), URL_PARTS_PATTERN, 1)
        )
    )
    targets = F.regexp_extract_all(F.col("html").cast("string"), F.lit(LINK_PATTERN), 1)
    return (
        pages.select(
            source.alias("source"), F.explode(F.array_distinct(targets)).alias("target")
        )
        .withColumn("target", _normalize_host(_ascii_lower(F.col("target"))))
        .filter("source != '' AND target != '' AND source != target")
        .distinct()
    )


def build_domain_links(hosts: DataFrame) -> DataFrame:
    """Build bidirectional ``source, target`` edges along each ``site``'s chain of parent domains.

    The chain stops below the top-level domain. IP addresses have no parent.
    """
    depth = F.explode(F.sequence(F.lit(2), F.size(F.split("site", r"\.")) - 1)).alias(
        "depth"
    )
    pairs = (
        hosts.filter(F.col("site").rlike(SUBDOMAIN_PATTERN))
        .select("site", depth)
        .selectExpr(
            "substring_index(site, '.', -depth - 1)",
            "substring_index(site, '.', -depth)",
        )
        .toDF("child", "parent")
        .distinct()
    )
    return pairs.selectExpr(
        "stack(2, child, parent, parent, child) AS (source, target)"
    )


def compute_verdict_shares(rule_results: DataFrame) -> DataFrame:
    """Return the fraction of each ``site``'s pages that the rules ``allow`` and ``block``."""
    shares = (
        F.avg(F.col("verdict").eqNullSafe(v).cast("int")).alias(v)
        for v in (ALLOW, BLOCK)
    )
    return (
        rule_results.groupBy(_normalize_host(F.col("host")).alias("site"))
        .agg(*shares)
        .filter("site != ''")
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    arcs_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return ``site, trust, distrust`` for hosts reached by either score, to within ``tolerance``.

    Each ``site, verdict`` seed starts with its maximum ``weight``, which defaults to 1. Normalizing
    either column by its total gives the personalised PageRank. Both scores propagate in the same
    iterations, over a single graph with one trust node and one distrust node per host.
    """

    def node_id(verdict: Column, site_col: str) -> Column:
        return F.concat(verdict, F.lit("."), site_col)

    def domain_key(node: Column) -> Column:
        return F.concat(
            F.substring_index(node, ".", 1), F.substring_index(node, ".", -2)
        )

    forward_edge = (
        node_id(F.lit(ALLOW), site_col) for site_col in ("source", "target")
    )
    reverse_edge = (
        node_id(F.lit(BLOCK), site_col) for site_col in ("target", "source")
    )
    edges = links.select(
        F.stack(F.lit(2), *forward_edge, *reverse_edge).alias("node", "peer")
    ).dropna()
    weight = (
        F.coalesce("weight", F.lit(1.0)) if "weight" in seeds.columns else F.lit(1.0)
    )
    seed_weights = seeds.groupBy(node_id(F.col("verdict"), "site").alias("node"))
    seed_weights = (
        seed_weights.agg(F.max(weight).alias("amount")).filter("amount > 0").dropna()
    )
    ranks = personalised_page_rank(
        edges, seed_weights, domain_key, damping, tolerance, arcs_per_part
    )
    verdict, site = (F.split("node", r"\.", 2)[i] for i in (0, 1))
    trust, distrust = (
        F.sum(F.when(verdict == v, F.col("rank"))) for v in (ALLOW, BLOCK)
    )
    scores = ranks.groupBy(site.alias("site")).agg(
        trust.alias("trust"), distrust.alias("distrust")
    )
    return scores.fillna(0.0)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    min_distrust: float = MIN_DISTRUST,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Classify pages with ``url`` and ``html`` columns as allowed or blocked.

    Returns ``page_id, host, path, rule, verdict, trust, distrust``. The longest matching rule wins,
    and block rules win ties. If no rule matches, a page is blocked when its host's distrust exceeds
    its trust by more than ``min_distrust``, which defaults to a tenth of the score a unit-weight
    seed retains. Every host is seeded from ``compute_verdict_shares``, and ``seeds`` can add a
    blocklist or allowlist as ``site, verdict`` rows. Scores are accurate to within ``tolerance``
    times ``min_distrust``, or times ``MIN_DISTRUST`` if ``min_distrust`` is 0.

    A URL that is null or lacks ``://`` gets an empty host and path, and is allowed. Null HTML has
    no links; all other HTML is scanned in full. Duplicate rows and null ids are preserved,
    duplicate links count once, and other columns are ignored.
    """
    rule_results = apply_rules(pages, rules)
    shares = materialize(compute_verdict_shares(rule_results)).unpivot(
        "site", [ALLOW, BLOCK], "verdict", "weight"
    )
    seeds = (
        shares if seeds is None else shares.unionByName(seeds, allowMissingColumns=True)
    )
    links = extract_host_links(pages).union(build_domain_links(seeds)).distinct()
    max_error = tolerance * (min_distrust if min_distrust > 0 else MIN_DISTRUST)
    scores = Lookup.build(propagate_trust(links, seeds, tolerance=max_error), "site")
    scored = join_lookups(
        rule_results.withColumn("site", _normalize_host(F.col("host"))), scores
    ).drop("site")
    is_distrusted = F.col("distrust") - F.col("trust") > min_distrust
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.fillna(0.0, ["trust", "distrust"]).withColumn("verdict", verdict)
