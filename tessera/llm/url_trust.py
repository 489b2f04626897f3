"""URL filter: rules first, and trust that spreads over links between hosts for what no rule covers.

Pages that a rule allows make their hosts trusted seeds, and blocked pages make
theirs distrusted seeds.  Trust follows links: what a trusted host links to is
likely good.  Distrust follows them backwards: who links to a bad host is likely
bad.  Both are personalised PageRank.  A host and the domain right above it also
link to each other, as they are in the same hands, unless that domain is one that
anyone can register under.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import scratch, table

#: Host and path beginnings with their verdicts; the longest that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
#: Ranks are final once ``STEPS`` steps change them by less than this in total; of either kind they sum to 1 at most.
TOLERANCE = 1e-4
#: Steps between two written tables of ranks.
STEPS = 8
#: Second-level names that registries of countries sell under, and domains of hosts that rent out names.
REGISTRY_NAMES = ["ac", "co", "com", "edu", "gob", "gov", "gouv", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch"]
SHARED_DOMAINS = ["appspot.com", "azurewebsites.net", "blogspot.com", "cloudfront.net", "fandom.com", "firebaseapp.com", "github.io", "gitlab.io",
                  "herokuapp.com", "livejournal.com", "medium.com", "neocities.org", "netlify.app", "pages.dev", "substack.com", "tumblr.com",
                  "vercel.app", "web.app", "weebly.com", "wixsite.com", "wordpress.com"]
#: A host is blocked if its distrust is more than this many times its trust.
DISTRUST_FROM = 1.0


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A to Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose domain covers the host and whose path begins the path, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        found.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _is_shared(domain: Column, shared: Sequence[str]) -> Column:
    """Whether names right under the domain belong to different owners."""
    return domain.isin(*shared) | domain.rlike(rf"^({'|'.join(REGISTRY_NAMES)})\.[a-z]{{2}}$")


def host_trust(judged: DataFrame, shared: Sequence[str] = SHARED_DOMAINS) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` from pages with ``host``, ``verdict`` (or null) and ``html``.

    Both start as the hosts' shares of allowed and blocked pages and sum to 1 at
    most over all hosts.  ``shared`` lists domains whose names belong to different owners.
    """
    store = scratch(judged.sparkSession, "hosts")
    pages = judged.where("host <> ''")
    seeds = pages.groupBy("host").agg(F.count_if(F.col("verdict") == "allow").alias("trust"), F.count_if(F.col("verdict") == "block").alias("distrust"))
    all_of = seeds.agg(F.greatest(F.sum("trust"), F.lit(1)).alias("t"), F.greatest(F.sum("distrust"), F.lit(1)).alias("d")).first() or (1, 1)
    seeds = store.save(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust") / (all_of[0] or 1), F.lit("distrust"), F.col("distrust") / (all_of[1] or 1))).alias("kind", "seed")), "seeds")
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("to")).withColumn(
        "to", F.translate("to", string.ascii_uppercase, string.ascii_lowercase))
    above = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    up = seeds.select("host", above.alias("to")).distinct().where((F.col("to") != "") & ~_is_shared(F.col("to"), shared))
    edges = (links.groupBy("host", "to").agg(F.count("*").alias("weight"))
             .unionByName(up.withColumn("weight", F.lit(1).cast("long"))).unionByName(up.select(F.col("to").alias("host"), F.col("host").alias("to"), F.lit(1).cast("long").alias("weight")))
             .where("host <> to"))
    flows = edges.withColumn("kind", F.lit("trust")).unionByName(
        edges.select(F.col("to").alias("host"), F.col("host").alias("to"), "weight", F.lit("distrust").alias("kind")))
    out = flows.groupBy("host", "kind").agg(F.sum("weight").alias("out"))
    flows = store.save(flows.groupBy("host", "to", "kind").agg(F.sum("weight").alias("weight")).join(out, ["host", "kind"])
                       .select("host", "to", "kind", (F.col("weight") / F.col("out")).alias("share")), "flows")
    start = seeds.select("host", "kind", (F.col("seed") * (1 - DAMPING)).alias("rank"))
    # Ranks only grow from step to step, so their sum shows how much they still change.
    ranks, before, turn = start, -1.0, 0
    while True:
        for _ in range(STEPS):
            moved = ranks.join(flows, ["host", "kind"]).select(F.col("to").alias("host"), "kind", (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
            ranks = start.unionByName(moved).groupBy("host", "kind").agg(F.sum("rank").alias("rank"))
        ranks, turn = store.save(ranks, f"ranks{turn}"), turn + 1
        total = ranks.agg(F.sum("rank")).first()[0] or 0.0
        if total - before < TOLERANCE:
            break
        before = total
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Every row of ``page_id``, ``url`` and ``html`` with its host, path, rule, verdict, trust and distrust.

    A null url, or one without ``://``, has an empty host and path.  What neither a
    rule nor its host's distrust blocks is allowed.
    """
    split = pages.select("page_id", "html", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"))
    ruled = split.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("verdict", F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string")))
    by_method = F.when(F.col("distrust") > DISTRUST_FROM * F.col("trust"), "block").otherwise("allow")
    return (ruled.drop("html").join(host_trust(ruled), "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", by_method).alias("verdict"), "trust", "distrust"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return filter_urls(table(spark, data_dir, "pages"))
