"""Allow or block URLs by rule, falling back to the host's link graph scores when no rule matches.

Uses only DataFrame functions. Each host is seeded with trust and distrust scores equal to the fractions of its pages
that the rules allow and block; ``link_graph`` propagates both scores to other hosts.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.values import or_empty
from starload.llm.frames import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    column,
    join_lookup,
    select_with_passthrough,
)
from starload.llm.link_graph import propagate_trust

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Group 1 captures an anchor's href if it is an absolute or protocol-relative URL.
_ANCHOR = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?((?:https?:)?//[^\s"'<>]+)"""


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"a rule needs a host and the verdict {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(
            _ascii_lower(F.lit(f".{self.host}"))
        ) & path.startswith(self.path)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    links: DataFrame | None = None,
    host_verdicts: DataFrame | None = None,
    min_distrust: float = 1.0,
    url_column: str = "url",
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return each page's ``host``, ``path``, ``rule`` and ``verdict``, plus its host's ``trust`` and ``distrust``.

    The longest matching rule applies, with block rules winning ties. If no rule matches, a page is blocked when its
    host's distrust exceeds both its trust and ``min_distrust`` (the average host scores 1). ``links`` has a ``url``
    and a ``target_url`` per link and defaults to running ``extract_links`` on the ``html`` column.

    Rules compile to a single expression, so limit them to hundreds. Pass allowlists and blocklists of any size in
    ``host_verdicts``, with columns ``host`` and ``verdict``. A listed host seeds the graph as if all its pages had
    that verdict (half each if listed with both) and is then classified like any other host. Entries with a null or
    unknown verdict are ignored.

    A URL that is null or lacks ``://`` gets an empty host and path, no rule and scores of 0, and is allowed. Hosts
    unreachable from any seed are also allowed. Duplicate rows are counted individually and preserved in the output.
    """
    df = pages.select(
        pack_passthrough(keep),
        extract_host(column(url_column)).alias("host"),
        extract_path(column(url_column)).alias("path"),
    )
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in rules_by_priority
    ]
    df = df.withColumn(
        "fit", F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    )
    rule_name = F.col("fit")[0]
    rule_verdict = F.col("fit")[1]

    seeds = _compute_seed_scores(df.select("host", rule_verdict.alias("verdict")))
    if host_verdicts is not None:
        entries = host_verdicts.select(
            _ascii_lower(F.col("host")).alias("host"), "verdict"
        )
        seeds = seeds.union(
            _compute_seed_scores(
                entries.where(F.col("verdict").isin(ALLOW, BLOCK)).distinct()
            )
        )
    links = extract_links(pages, url_column) if links is None else links
    edges = links.select(
        extract_host(F.col("url")).alias("source"),
        extract_host(F.col("target_url")).alias("target"),
        F.lit(1).alias("weight"),
    )
    df = join_lookup(
        df, propagate_trust(edges, seeds), "host", spread_by=PASSTHROUGH_COLUMN
    ).fillna(0.0, ["trust", "distrust"])

    graph_verdict = F.when(
        F.col("distrust") > F.greatest("trust", F.lit(min_distrust)), BLOCK
    ).otherwise(ALLOW)
    df = df.withColumns(
        {"rule": rule_name, "verdict": F.coalesce(rule_verdict, graph_verdict)}
    )
    return select_with_passthrough(
        df, ["host", "path", "rule", "verdict", "trust", "distrust"]
    )


def extract_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return ``url`` and ``target_url`` for each anchor with a host. Relative links are same-host, so are skipped."""
    targets = F.explode(
        F.regexp_extract_all(column(html_column).cast("string"), F.lit(_ANCHOR), 1)
    )
    links = pages.select(column(url_column).alias("url"), targets.alias("target_url"))
    return links.withColumn(
        "target_url", F.regexp_replace("target_url", "^//", "https://")
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return _ascii_lower(
        or_empty(F.regexp_extract(url.cast("string"), _HOST_AND_PATH, 1))
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return or_empty(F.regexp_extract(url.cast("string"), _HOST_AND_PATH, 2))


def _compute_seed_scores(verdicts: DataFrame) -> DataFrame:
    """Compute ``trust`` and ``distrust`` per ``host`` as the fractions of its rows that are allowed and blocked."""
    trust, distrust = (
        F.count_if(F.col("verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    return verdicts.groupBy("host").agg(
        trust.alias("trust"), distrust.alias("distrust")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
