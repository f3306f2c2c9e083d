"""Allowing and blocking pages by URL: explicit rules first, and the link graph for the rest.

The rules also give the seeds. A host whose front page they block is a blocked seed, and one where they allow
some page and block none is trusted. Trust flows along links from the trusted seeds, and distrust flows against
them from the blocked ones, both as personalised PageRank. A host that no good host links to, and that links
to bad ones, ends up with far more distrust than trust and is blocked.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.staging import Stage, passing_tables, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_ITERATIONS_PER_CHECKPOINT = 5
_RANK_KEY_COLUMNS = ["verdict", "host"]


@dataclass(frozen=True)
class Rule:
    """Fits the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule applies to a lower-cased host and a path."""
        return F.concat(F.lit("."), host).endswith(
            f".{self.host.lower()}"
        ) & path.startswith(self.path)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    links: DataFrame | None = None,
    more_seeds: DataFrame | None = None,
    min_distrust: float = 0.05,
    min_ratio: float = 2.0,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every row of ``(page_id, url, html)``.

    The longest rule that fits decides; of two equally long ones, the one that blocks. Without a rule, a
    page is blocked if its host's distrust exceeds both ``min_distrust``, where each seed puts in one unit, and
    ``min_ratio`` times its trust.

    ``links`` is ``(host, target)``; by default the ``hyperlinks`` and ``mirror_links`` of the pages. Rules are
    compiled into the plan, so give long lists of hosts as ``more_seeds`` of ``(host, verdict)``.

    A URL that is null or has no ``://`` has an empty host and path, is outside the graph and is allowed.
    Null HTML has no links. Long values are read whole, a repeated row is judged once per copy, other columns
    are ignored, and no rows give no rows.
    """
    ruled = materialize(
        _with_matching_rule(pages.select("page_id", *_host_and_path_columns()), rules),
        "ruled-pages",
    )
    seeds = _select_seed_hosts(ruled, rules)
    if more_seeds is not None:
        seeds = seeds.unionByName(more_seeds.select("host", "verdict"))
    scores = propagate_trust(
        (
            extract_hyperlinks(pages).unionByName(find_mirror_links(pages))
            if links is None
            else links
        ),
        seeds,
    )
    threshold = F.greatest(F.lit(min_distrust), min_ratio * F.col("trust"))
    by_graph = F.when(F.col("distrust") > threshold, BLOCK).otherwise(ALLOW)
    return (
        ruled.join(scores, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn("verdict", F.coalesce("verdict", by_graph))
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def extract_hyperlinks(pages: DataFrame) -> DataFrame:
    """``(host, target)`` for the hosts that each page's anchors name."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_HREF_HOST_PATTERN)))
    named = pages.select(*_host_and_path_columns(), F.explode(targets).alias("target"))
    return named.select("host", _lower_ascii(F.col("target")).alias("target"))


def find_mirror_links(pages: DataFrame, min_chars: int = 200) -> DataFrame:
    """``(host, target)`` from each host that repeats an ``<article>`` to the host of its lowest-numbered page.

    Mirrors and scrapers seldom name their source, but copying it ties them to it as a link would.
    """
    article = F.substring_index(
        F.substring_index("html", "</article>", 1), "<article", -1
    )
    carriers = (
        pages.filter(F.col("html").contains("</article>"))
        .select("page_id", *_host_and_path_columns(), article.alias("article"))
        .groupBy(
            F.when(F.length("article") >= min_chars, F.md5("article")).alias("digest"),
            "host",
        )
        .agg(F.min("page_id").alias("page_id"))
    )
    carriers = materialize(carriers, "article-hosts").filter("host != ''")
    originals = carriers.groupBy("digest").agg(
        F.min(F.struct("page_id", "host"))["host"].alias("target")
    )
    return carriers.join(materialize(originals, "article-sources"), "digest").select(
        "host", "target"
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """``(host, trust, distrust)`` for the hosts that ``seeds`` of ``(host, verdict)`` reach.

    Each score is a personalised PageRank, scaled to sum to its number of seeds. The walks go on until the
    rank that further steps could add is at most ``tolerance`` of what they have dealt out.

    Repeated links count once; loops and links with a null or empty end are ignored. Both walks share their
    jobs, and the rank that flows into a much-linked host is summed before the shuffle.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance positive"
        )
    score = F.col("score")
    fading = damping**_ITERATIONS_PER_CHECKPOINT
    with passing_tables(links.sparkSession) as stage:
        edges = _build_weighted_edges(links, damping, stage)
        ranks = restarts = stage(
            seeds.select(*_RANK_KEY_COLUMNS)
            .dropna()
            .distinct()
            .withColumn("score", F.lit(1.0)),
            "seeds",
        )
        totals = n_seeds = _totals(restarts)
        while True:
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                passed_on = ranks.join(edges, _RANK_KEY_COLUMNS).select(
                    "verdict", "target", score * F.col("share")
                )
                ranks = (
                    restarts.union(passed_on)
                    .groupBy(*_RANK_KEY_COLUMNS)
                    .agg(F.sum(score).alias("score"))
                )
            ranks = stage(ranks, "host-ranks")
            before, totals = totals, _totals(ranks)
            # Ranks only grow, each step by at most ``damping`` times the one before, which bounds what is to come.
            growth = max(
                (1 - before[walk] / totals[walk] for walk in totals), default=0.0
            )
            if growth * fading / (1 - fading) <= tolerance:
                break

        def scaled(walk: str) -> Column:
            # A walker at a host without links returns to the seeds, which only scales the result.
            scale = n_seeds[walk] / totals[walk] if walk in totals else 0.0
            return F.sum(F.when(F.col("verdict") == walk, score * scale).otherwise(0.0))

        scores = ranks.groupBy("host").agg(
            scaled(ALLOW).alias("trust"), scaled(BLOCK).alias("distrust")
        )
        return materialize(scores, "host-scores")


def _build_weighted_edges(links: DataFrame, damping: float, stage: Stage) -> DataFrame:
    """``(verdict, host, target, share)``: the part of a host's rank that each walk passes to each neighbour."""
    host, target = F.col("host"), F.col("target")
    forward = F.struct(F.lit(ALLOW).alias("verdict"), host, target)
    backward = F.struct(
        F.lit(BLOCK).alias("verdict"), target.alias("host"), host.alias("target")
    )
    distinct = (
        links.select(host, target)
        .filter((host != target) & (host != "") & (target != ""))
        .distinct()
    )
    edges = stage(distinct.select(F.inline(F.array(forward, backward))), "host-edges")
    shares = stage(
        edges.groupBy(*_RANK_KEY_COLUMNS).agg((damping / F.count("*")).alias("share")),
        "host-shares",
    )
    return stage(edges.join(shares, _RANK_KEY_COLUMNS), "weighted-edges")


def _totals(ranks: DataFrame) -> dict[str, float]:
    """The sum of the ranks in each of the two walks."""
    return dict(
        ranks.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy("verdict")
        .sum("score")
        .collect()
    )


def _select_seed_hosts(ruled: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    hosts = (
        ruled.filter("host != ''")
        .groupBy("host")
        .agg(F.every(F.col("verdict") == ALLOW).alias("only_allowed"))
    )
    front_pages = _with_matching_rule(hosts.withColumn("path", F.lit("/")), rules)
    kind = F.when(F.col("verdict") == BLOCK, BLOCK).when(F.col("only_allowed"), ALLOW)
    return front_pages.select("host", kind.alias("verdict"))


def _host_and_path_columns() -> list[Column]:
    url = F.coalesce("url", F.lit(""))
    return [
        _lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    ]


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ALPHABET.upper(), _ALPHABET)


def _with_matching_rule(addresses: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    by_priority = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    fitting = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in by_priority
    ]
    winner = F.coalesce(*fitting, F.lit(None).cast("array<string>"))
    return addresses.withColumns({"rule": winner[0], "verdict": winner[1]})
