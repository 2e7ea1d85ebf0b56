"""Filter URLs by explicit rules and by the reputation of their hosts.

Reputation is an empirical-Bayes estimate.  Hosts have few labelled pages, so a
host's share of bad pages is drawn towards that of its registered domain, the
domain's towards its suffix's, and the suffix's towards that of all pages.  How
strongly is read from the data: the more the groups of a level differ among
themselves, the less they are drawn.  A host without labelled pages is judged by
the nearest of these levels that has some.  A page is blocked when even the lower
bound of the posterior share of bad pages is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.texts import stored

# (what to do, host, path): a rule fits its host and all subdomains, and paths that start with its own.
Rule = tuple[str, str, str]
MAX_BAD_SHARE = 0.25
# Standard deviations below the posterior mean at which the bound lies.
BOUND_WIDTH = 1.64
# Suffixes of two labels under which anyone can register a domain: the common ones of the
# public suffix list, by country.  Any other suffix is taken to be the last label.
TWO_PART_SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "ar": "com net org gob edu", "au": "com net org edu gov id", "br": "com net org gov edu", "cn": "com net org gov edu ac",
    "hk": "com net org edu gov", "id": "co or ac go web", "il": "co org ac gov", "in": "co net org ac gov",
    "jp": "co ne or ac go", "ke": "co or ac go", "kr": "co ne or ac go", "mx": "com net org gob edu",
    "my": "com net org edu gov", "nz": "co net org ac govt", "pl": "com net org edu gov", "sg": "com net org edu gov",
    "th": "co or ac go in", "tr": "com net org edu gov", "tw": "com net org edu gov", "ua": "com net org edu gov",
    "uk": "co org ac gov me net ltd plc sch nhs", "za": "co org ac gov net"}.items() for kind in kinds.split())


def url_host(url: Column) -> Column:
    """The host as written after ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the first slash after the host up to ``?``, ``#`` or the end; a URL in the query has no part in it."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    return F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*+(/[^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; NULL if none does."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule")))
            for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


def _last_labels(host: Column, beyond_suffix: int) -> Column:
    """The suffix of a host with so many labels before it."""
    long = F.substring_index(host, ".", -2).isin(*TWO_PART_SUFFIXES)
    return (F.when(long, F.substring_index(host, ".", -2 - beyond_suffix))
            .otherwise(F.substring_index(host, ".", -1 - beyond_suffix)))


def reputation(outcomes: DataFrame, width: float = BOUND_WIDTH) -> DataFrame:
    """Per host of ``outcomes`` (host, bad 0/1 or NULL): posterior mean and lower bound of its share of bad pages.

    A host whose outcomes are all NULL gets those of its domain, else of its suffix,
    else of all pages.  An empty host belongs to no domain and has its own or none.
    Outcomes are counted per host before anything else, so a host with most of the
    pages costs no more than any other.
    """
    every = (outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad"))
             .select("host", _last_labels(F.col("host"), 1).alias("domain"), _last_labels(F.col("host"), 0).alias("suffix"),
                     F.lit("").alias("all"), F.col("n").cast("double"), F.col("bad").cast("double")))
    every = stored(every, "host-outcomes")
    counts = every.where("n > 0")
    levels = ["all", "suffix", "domain", "host"]
    prior = counts.groupBy("all").agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("mean"),
                                      (F.sum("n") + 1).alias("pages"))
    posteriors = {"all": prior}
    for above, level in zip(levels, levels[1:]):
        keys = list(dict.fromkeys([level, above]))
        # Each level reads the one above twice; written down, the pages are still read once.
        totals = stored(counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
                        .join(prior.select(above, "mean"), above), f"{level}-outcomes")
        # Method of moments: how far the groups' shares lie apart beyond what their sizes explain
        # gives the weight of the beta prior, in pages.
        noise = F.sum(F.col("mean") * (1 - F.col("mean")))
        spread = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("mean"), 2))
        between = F.greatest((spread - noise) / F.greatest(F.sum("n") - F.count("*"), F.lit(1.0)), F.lit(1e-4))
        weight = totals.agg(F.greatest(noise / F.count("*") / between - 1, F.lit(1.0)).alias("weight"))
        posterior = totals.join(F.broadcast(weight)).withColumns(
            {"a": F.col("bad") + F.col("mean") * F.col("weight"), "b": F.col("n") + F.col("weight")})
        prior = posterior.select(level, (F.col("a") / F.col("b")).alias("mean"), F.col("b").alias("pages"))
        posteriors[level] = prior
    bound = F.col("mean") - width * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("pages") + 1))
    judged = every.select(*levels)
    for level, posterior in posteriors.items():
        found = F.struct(F.col("mean").alias("bad_share"), F.greatest(bound, F.lit(0.0)).alias("bad_bound"))
        judged = judged.join(posterior.select(level, found.alias(f"by_{level}")), level, "left")
    wider = F.when(F.col("host") != "", F.coalesce("by_domain", "by_suffix", "by_all"))
    found = judged.select("host", F.coalesce("by_host", wider).alias("found")).select("host", "found.*")
    # Written down, it is shuffled for itself where pages are joined to it, so that Spark can split a host with very many.
    return stored(found, "host-reputation")


def judge(pages: DataFrame, labels: DataFrame, rules: Sequence[Rule], max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation for every page.

    ``labels`` gives outcomes by page: ``doc_id`` and ``quality`` 0 or toxic 1 for a bad
    one.  A URL that is NULL or has no ``://`` has an empty host and path, and is
    allowed unless a rule or the outcomes of other such pages block it.
    """
    url = F.col("url")
    rows = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    bad = (labels.groupBy(F.col("doc_id").alias("_id"))
           .agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad")))
    known = reputation(rows.join(bad, F.col("page_id") == F.col("_id"), "left").select("host", "bad"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (rows.join(known, "host", "left").withColumn("_rule", rule)
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("bad_bound") > max_bad_share, "block").otherwise("allow"))
                    .alias("verdict"), "bad_share", "bad_bound"))
