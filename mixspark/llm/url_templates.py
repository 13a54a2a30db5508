"""URL filtering by path templates.

Rules of host and path decide what they cover. For every other URL, the paths of
each host form a tree. A segment that few URLs of its parent share becomes a
wildcard, so that the tree holds templates such as /en/*. The URLs under a rule
serve as labels. Sibling branches whose shares of blocked URLs do not differ
significantly merge, and have their labels in common. A template's share, smoothed towards
that of the pages above it, decides. Where the shares do not differ significantly, the one
above holds. Blocked siblings say nothing about URLs without a label. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixspark.llm.common import stored

DEPTH = 4  # levels of the tree; a deeper rest of a path is one wildcard
MIN_URLS = 5  # URLs that share a literal segment, at least
MIN_SHARE = 0.02  # of the URLs of its parent
NEUTRAL = 0.3  # share of blocked URLs where nothing is known
PRIOR = 4.0  # URLs that a parent's share counts for besides those without a label
SIGNIFICANT = 2.0  # standard errors between a branch and its parent or sibling
BLOCK_FROM = 0.5  # smoothed share of blocked URLs from which a template is rejected

Rule = tuple[str, str, str]  # allow or block, host, path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for a null or one without "://"."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule (as host and path) that covers a URL, and its verdict; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2])
    first = lambda value: F.coalesce(*[F.when(fits(r), F.lit(value(r))) for r in ordered]) if rules else F.lit(None).cast("string")
    return first(lambda r: r[1] + r[2]), first(lambda r: r[0])


def generalised(urls: DataFrame) -> DataFrame:
    """`urls` (host, segments) with `template`: level by level, a segment is kept or becomes a wildcard."""
    urls = urls.withColumn("template", F.lit("/"))
    for level in range(DEPTH):
        segment = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        urls = urls.withColumn("segment", segment)
        counts = urls.groupBy("host", "template", "segment").agg(F.count("*").alias("n"))
        parents = counts.groupBy("host", "template").agg(F.sum("n").alias("total"))
        enough = (F.col("n") >= MIN_URLS) & (F.col("n") >= F.col("total") * MIN_SHARE)
        # Stored first, so that a host with very many URLs meets its few literals in a join that can be split.
        literal = stored(counts.join(parents, ["host", "template"]).where(enough).drop("n", "total"), "literals")
        urls = urls.join(literal.withColumn("literal", F.lit(True)), ["host", "template", "segment"], "left")
        ended = F.size("segments") <= level
        step = F.when(ended, "").when(F.col("literal"), F.concat("segment", F.lit("/"))).otherwise("*/")
        urls = urls.withColumn("template", F.concat("template", step)).drop("segment", "literal")
    return urls.withColumn("template", F.when(F.size("segments") > DEPTH, F.concat("template", F.lit("**"))).otherwise(F.col("template")))


def _error(share: Column, labels: Column) -> Column:
    """Standard error of a share of blocked URLs among so many labels."""
    return F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / labels)


def merged_branches(templates: DataFrame) -> DataFrame:
    """`templates` (host, template, n labels, bad ones) with `branch`: the template after merging similar branches.

    From the root down, labelled siblings are taken by their share of bad labels,
    and each one joins those before it unless the shares differ significantly. The
    templates below merged siblings are siblings too. A merged segment lists its
    parts, divided by "#", which no path holds. Few segments of a page are literals, so
    its branches fit an array.
    """

    def joined(groups: Column, s: Column) -> Column:
        last = F.get(groups, F.size(groups) - 1)
        n, bad = last["n"] + s["n"], last["bad"] + s["bad"]
        alike = F.abs(last["bad"] / last["n"] - s["bad"] / s["n"]) <= SIGNIFICANT * _error(bad / n, last["n"] * s["n"] / n)
        both = F.struct(n.alias("n"), bad.alias("bad"), F.concat(last["segments"], s["segments"]).alias("segments"))
        alone = F.struct(s["n"].alias("n"), s["bad"].alias("bad"), s["segments"].alias("segments"))
        return F.when(alike, F.concat(F.slice(groups, 1, F.size(groups) - 1), F.array(both))).otherwise(F.concat(groups, F.array(alone)))

    none = F.array().cast("array<struct<n:double,bad:double,segments:array<string>>>")
    templates = templates.withColumn("branch", F.lit("/"))
    for level in range(1, DEPTH + 2):
        templates = templates.withColumn("segment", F.coalesce(F.get(F.split("template", "/"), F.lit(level)), F.lit("")))
        sums = [F.sum(c).cast("double").alias(c) for c in ("n", "bad")]
        siblings = templates.where("segment != '' and n > 0").groupBy("host", "branch", "segment").agg(*sums)
        one = F.struct((F.col("bad") / F.col("n")).alias("share"), F.array("segment").alias("segments"), "n", "bad")
        groups = siblings.groupBy("host", "branch").agg(F.aggregate(F.sort_array(F.collect_list(one)), none, joined).alias("groups"))
        named = groups.select("host", "branch", F.explode("groups.segments").alias("segments")).select(
            "host", "branch", F.explode("segments").alias("segment"), F.array_join(F.array_sort("segments"), "#").alias("merged")
        )
        templates = stored(templates.join(named, ["host", "branch", "segment"], "left"), "branches")
        step = F.when(F.col("segment") == "", "").otherwise(F.concat(F.coalesce("merged", "segment"), F.lit("/")))
        templates = templates.withColumn("branch", F.concat("branch", step)).drop("segment", "merged")
    return templates


def template_purity(urls: DataFrame) -> DataFrame:
    """host, template, branch, blocked_share for every template of `urls` (host, template, label: 1 blocked, 0 allowed or null).

    Labels of the template itself and of the pages on the way to it count, each
    with those of the branches merged with it (`merged_branches`). The share
    starts at NEUTRAL and is smoothed from page to page down to the template. URLs
    without a label count with the share above them, as many for each label as the
    template has itself.
    """
    count = [F.count("*").alias("urls"), F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("bad")]
    leaves = merged_branches(stored(urls.groupBy("host", "template").agg(*count), "templates"))
    common = leaves.groupBy("host", "branch").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    parts = F.split("template", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")))
    ways = leaves.select("host", "template", "branch", F.explode(F.array_union(above, F.array("template"))).alias("page"))
    labels = F.struct(F.length("template").alias("length"), *[F.col(c).cast("double").alias(c) for c in ("urls", "n", "all_n", "all_bad")])
    labelled = leaves.where("n > 0").join(common, ["host", "branch"]).select("host", F.col("template").alias("page"), labels.alias("labels"))

    def smoothed(parent: Column, at: Column) -> Column:
        n, bad = at["all_n"], at["all_bad"]
        unlabelled = (at["urls"] - at["n"]) * n / at["n"]
        differs = F.abs(bad / n - parent) > SIGNIFICANT * _error(parent, n)
        return F.when(differs, (bad + parent * (unlabelled + PRIOR)) / (n + unlabelled + PRIOR)).otherwise(parent)

    found = ways.join(labelled, ["host", "page"], "left").groupBy("host", "template", "branch")
    found = found.agg(F.sort_array(F.collect_list("labels")).alias("labels"))
    return found.select("host", "template", "branch", F.aggregate("labels", F.lit(NEUTRAL), smoothed).alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per row of `pages` (page_id, url): page_id, host, path, rule, verdict, template, blocked_share.

    A URL without host and path has the template "/" on the host "". A host
    without any labelled URL is allowed.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", rule.alias("rule"), ruled.alias("ruled"), F.filter(F.split("path", "/"), lambda s: s != "").alias("segments"))
    urls = stored(generalised(urls), "url-templates")
    labelled = urls.withColumn("label", F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0))
    shares = stored(template_purity(labelled), "template-shares")
    verdict = F.coalesce("ruled", F.when(F.col("blocked_share") >= BLOCK_FROM, "block").otherwise("allow"))
    return urls.join(shares, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share"
    )
