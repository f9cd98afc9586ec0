"""URL filters: fixed rules first, then trust and distrust that spread over the links between hosts.

Rules judge the urls they fit.  Their verdicts make seeds: hosts with allowed
pages are trusted, hosts with blocked pages are not.  Two personalised
PageRanks run over the host graph.  Trust follows links (whom a trusted host
links to is likely fine); distrust runs against them (who links to a blocked
host is likely its kind).  A host whose distrust outweighs its trust is
blocked.  Both ranks spread until they are settled and every host within reach
has its share.

Hosts are joined and summed as rows, however many there are; every few turns
the ranks are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.session import job_folder

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host, start of the path, and verdict; a rule covers all subdomains of its host.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
TOLERANCE = 1e-6  # ranks are settled once they change by less in sum; all trust is 1, and so is all distrust
TURNS_A_WRITE = 4
THRESHOLD = 4.0  # a host is blocked if its distrust is more than so many times its trust


def with_host(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (lower case, with any port) and ``path``; both are empty where there is no ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def _ruled(rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; null where none does."""
    fits = lambda h, p: ((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p)
    ranked = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    first = lambda value: F.coalesce(*[F.when(fits(h, p), value(h, p, v)) for h, p, v in ranked], F.lit(None).cast("string"))
    return first(lambda h, p, v: F.lit(h + p)), first(lambda h, p, v: F.lit(v))


def host_links(pages: DataFrame) -> DataFrame:
    """How many pages of host ``a`` link to host ``b``; pages need ``host`` and ``html``.

    A subdomain also counts as linked with the domain above it, both ways:
    whoever runs one runs the other.
    """
    targets = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)), lambda h: F.translate(h, _UPPER, _LOWER)))
    links = pages.select(F.col("host").alias("a"), F.explode(targets).alias("b")).groupBy("a", "b").agg(F.count("*").alias("n"))
    above = F.regexp_replace("host", r"^[^.]+\.", "")
    kin = pages.select("host").distinct().select(F.col("host").alias("a"), above.alias("b")).filter(r"b rlike '[^.][.][^.]+[.][^.]'")
    return links.unionAll(kin.select("a", "b", F.lit(1))).unionAll(kin.select("b", "a", F.lit(1))).filter("a <> b and a <> '' and b <> ''").groupBy("a", "b").agg(F.sum("n").alias("n"))


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """``trust`` and ``distrust`` of every host that seeds reach.

    ``links`` has a, b, n; ``seeds`` host, allowed and blocked (numbers of pages).
    The number of turns grows with the logarithm of ``tolerance`` or, if that
    is more, with the longest way from a seed to a host.
    """
    spark, folder = links.sparkSession, job_folder(links.sparkSession, "hosts")
    ways = links.select("a", "b", "n", F.lit("trust").alias("kind")).unionAll(links.select("b", "a", "n", F.lit("distrust")))
    out = ways.groupBy("a", "kind").agg(F.sum("n").alias("all"))
    ways.join(out, ["a", "kind"]).select("a", "b", "kind", (F.col("n") / F.col("all")).alias("share")).write.parquet(f"{folder}/ways")
    ways = spark.read.parquet(f"{folder}/ways")
    totals = seeds.agg(F.greatest(F.sum("allowed"), F.lit(1)).alias("x"), F.greatest(F.sum("blocked"), F.lit(1)).alias("y")).first() or (1, 1)
    start = seeds.select("host", F.expr("stack(2, 'trust', double(allowed), 'distrust', double(blocked)) as (kind, mass)")).filter("mass > 0")
    start = start.select("host", "kind", (F.col("mass") / F.when(F.col("kind") == "trust", totals[0] or 1).otherwise(totals[1] or 1)).alias("mass"))
    start.write.parquet(f"{folder}/0")
    start = rank = spark.read.parquet(f"{folder}/0")
    turn, settled = 0, False
    while not settled:
        before = rank
        for _ in range(TURNS_A_WRITE):
            passed = rank.withColumnRenamed("host", "a").join(ways, ["a", "kind"]).select(F.col("b").alias("host"), "kind", (damping * F.col("mass") * F.col("share")).alias("mass"))
            rank = passed.unionAll(start.select("host", "kind", (1 - damping) * F.col("mass"))).groupBy("host", "kind").agg(F.sum("mass").alias("mass"))
        turn += TURNS_A_WRITE
        rank.write.parquet(f"{folder}/{turn}")
        rank = spark.read.parquet(f"{folder}/{turn}")
        both = rank.unionAll(before.select("host", "kind", -F.col("mass"))).groupBy("host", "kind").agg(F.abs(F.sum("mass")).alias("change"), F.count("*").alias("n"))
        change, reached = both.agg(F.coalesce(F.sum("change"), F.lit(0.0)), F.count(F.when(F.col("n") == 1, 1))).first()
        settled = change < tolerance and not reached
    mass = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(mass("trust"), mass("distrust"))


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """page_id, host, path, ``rule`` (the one that decided, or null), ``verdict``, and the host's trust and distrust.

    ``pages`` has page_id, url and html.  Hosts that no seed reaches are
    allowed, and so are pages without a host.
    """
    rule, verdict = _ruled(rules)
    found = with_host(pages.select("page_id", "url", "html")).withColumns({"rule": rule, "ruled": verdict})
    count = lambda v: F.count(F.when(F.col("ruled") == v, 1))
    seeds = found.groupBy("host").agg(count("allow").alias("allowed"), count("block").alias("blocked"))
    ranks = propagate(host_links(found), seeds)
    spread = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", "ruled").join(ranks, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", spread).alias("verdict"), "trust", "distrust")
