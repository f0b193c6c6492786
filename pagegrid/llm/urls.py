"""URL filtering by rules and by the reputation of hosts.

Labelled page outcomes (bad or not) are counted per host, registered domain and
suffix.  Each level's bad rate gets a beta prior centred on the level above it,
so a host with few labels is judged mostly by its domain, and a domain with few
by its suffix.  How much a prior weighs is estimated from how far the rates of
a level differ.  A page is blocked if the lower bound of its host's bad rate is
above a limit.  Everything is DataFrame functions.

A registered domain is a public suffix, like ``com`` or ``co.uk``, with one more
label.  Suffixes of several labels come from a table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegrid.session import materialize

#: A host is blocked if its bad rate is above this with about 95 % certainty.
MAX_BAD_RATE = 0.5
BOUND_DEVIATIONS = 1.64

#: Common public suffixes of several labels, in the notation of publicsuffix.org:
#: ``*`` stands for any label and ``!`` marks an exception.
PUBLIC_SUFFIXES = tuple(f"{name}.{country}" for country, names in {
    "uk": "co org me ltd plc net ac gov nhs police", "au": "com net org edu gov asn id",
    "jp": "co ne or ac go ad ed gr lg", "nz": "co net org ac govt geek gen school iwi maori",
    "kr": "co ne or re pe go ac", "in": "co net org gen firm ind ac edu res gov", "za": "co net org web ac gov",
    "br": "com net org gov edu art blog eco ind inf tv", "cn": "com net org gov edu ac", "tw": "com net org gov edu idv",
    "hk": "com net org gov edu idv", "sg": "com net org gov edu", "my": "com net org gov edu name",
    "mx": "com net org gob edu", "ar": "com net org gob edu", "co": "com net org gov edu nom", "pe": "com net org gob edu nom",
    "tr": "com net org gov edu web gen bel k12", "il": "co net org ac gov muni k12", "id": "co net or web ac go sch my",
    "th": "co net or in ac go", "ph": "com net org gov edu", "vn": "com net org gov edu", "pk": "com net org gov edu",
    "ua": "com net org gov edu in", "pl": "com net org gov edu info", "sa": "com net org gov edu",
    "eg": "com net org gov edu", "ng": "com net org gov edu", "ke": "co ne or ac go", "at": "co or ac gv",
    "es": "com nom org gob edu", "pt": "com org gov edu", "gr": "com net org gov edu", "hu": "co org info",
}.items() for name in names.split()) + ("*.sch.uk", "*.bd", "*.ck", "!www.ck")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def domain_and_suffix(host: Column, suffixes: Iterable[str] = PUBLIC_SUFFIXES) -> tuple[Column, Column]:
    """The registered domain and the public suffix of a host.  The longest entry
    of ``suffixes`` that fits counts; without one the last label is the suffix.  A
    host that is a suffix itself is its own domain."""
    listed: dict[tuple[str, int], list[str]] = {}
    for entry in suffixes:
        kind = entry[:1] if entry[:1] in ("!", "*") else ""
        name = entry.removeprefix("!").removeprefix("*.")
        listed.setdefault((kind, name.count(".") + 1), []).append(name)
    fits = lambda kinds, more: [F.when(last_labels(host, n).isin(names), F.lit(n + more))
                                for (kind, n), names in listed.items() if kind == kinds]
    size = F.coalesce(*fits("!", -1), F.greatest(F.lit(1), F.lit(1), *fits("", 0), *fits("*", 1)))
    last = lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    return last(size + 1), last(size)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``rule, verdict``, or null.

    ``rules`` are pairs of a verdict and a host with a path, like ``("block",
    "example.com/de/")``.  A rule fits its host and all subdomains if the path
    starts with the rule's path.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, rule in rules:
        by_host.setdefault(rule.partition("/")[0], []).append((rule, verdict))
    if not by_host:
        return F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    table = F.create_map(*[x for name, found in by_host.items() for x in (
        F.lit(name), F.array(*[F.struct(
            F.lit(len(r)).alias("size"), F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in found]))])
    labels = F.split(host, "\\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = F.flatten(F.filter(F.transform(hosts, lambda h: table[h]), lambda found: found.isNotNull()))
    fits = lambda r: F.startswith(path, F.substring(r["rule"], F.instr(r["rule"], "/"), F.length(r["rule"])))
    return F.array_max(F.filter(named, fits))


def bad_rates(labelled: DataFrame, suffixes: Iterable[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """The posterior bad rate of every host of ``labelled`` (``host, bad``):
    ``host, domain, suffix, rate, deviation``, with the same columns for domains
    (``host`` null), for suffixes (``domain`` null too) and for all pages.

    Rows with a null ``bad`` are left out.  Without labels there is one row for
    all pages, with the rate 0.5.
    """
    domain, suffix = domain_and_suffix(F.col("host"), suffixes)
    hosts = materialize(
        labelled.where("bad is not null").groupBy("host").agg(
            F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("k"))
        .withColumn("domain", domain).withColumn("suffix", suffix),
        "host-outcomes")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    alpha, beta = (total.k or 0) + 1.0, (total.n or 0) - (total.k or 0) + 1.0
    top = hosts.sparkSession.range(1).select(
        *[F.lit(None).cast("string").alias(c) for c in ("host", "domain", "suffix")],
        F.lit(alpha).alias("alpha"), F.lit(beta).alias("beta"))
    levels, above = [top], top.select("alpha", "beta")
    for keys in (["suffix"], ["domain", "suffix"], ["host", "domain", "suffix"]):
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        groups = groups.crossJoin(F.broadcast(above)) if keys == ["suffix"] else groups.join(above, keys[1:])
        groups = groups.withColumn("mean", F.col("alpha") / (F.col("alpha") + F.col("beta")))
        # Spread of the rates around the level above, beyond what chance gives.
        spread = groups.agg(
            F.sum(F.pow(F.col("k") - F.col("n") * F.col("mean"), 2) - F.col("n") * F.col("mean") * (1 - F.col("mean"))).alias("excess"),
            F.sum(F.col("n") * (F.col("n") - 1) * F.col("mean") * (1 - F.col("mean"))).alias("pairs")).first()
        share = (spread.excess or 0.0) / spread.pairs if spread.pairs else 0.0
        weight = 1 / min(max(share, 1e-3), 0.5) - 1
        level = materialize(groups.select(
            *keys, (F.col("k") + F.lit(weight) * F.col("mean")).alias("alpha"),
            (F.col("n") - F.col("k") + F.lit(weight) * (1 - F.col("mean"))).alias("beta")), "bad-rates")
        levels.append(level)
        above = level
    size = F.col("alpha") + F.col("beta")
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level, allowMissingColumns=True)
    return every.select("host", "domain", "suffix", (F.col("alpha") / size).alias("rate"),
                        F.sqrt(F.col("alpha") * F.col("beta") / (size * size * (size + 1))).alias("deviation"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]],
               page_id: str = "page_id", url: str = "url",
               suffixes: Iterable[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """``id, host, path, rule, verdict, bad_rate`` for every row of ``pages``.

    A fitting rule decides.  Else the page is blocked if the lower bound of the
    bad rate is above ``MAX_BAD_RATE``: that of its host, or of the nearest level
    with labels.  ``suffixes`` lists the public suffixes.  Null urls and urls without ``://`` have an empty host and path.
    """
    suffixes = tuple(suffixes)
    rates = materialize(bad_rates(labelled, suffixes), "url-reputation")
    domain, suffix = domain_and_suffix(F.col("host"), suffixes)
    lower = (F.col("rate") - BOUND_DEVIATIONS * F.col("deviation")).alias("lower")
    parts = pages.select(F.col(page_id).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parts = parts.withColumn("domain", domain).withColumn("suffix", suffix)
    found = (
        parts
        .join(rates.where("host is not null").select("host", F.struct("rate", lower).alias("h")), "host", "left")
        .join(rates.where("host is null and domain is not null").select("domain", F.struct("rate", lower).alias("d")), "domain", "left")
        .join(rates.where("domain is null and suffix is not null").select("suffix", F.struct("rate", lower).alias("s")), "suffix", "left")
        .crossJoin(F.broadcast(rates.where("suffix is null").select(F.struct("rate", lower).alias("a")))))
    return found.withColumn("r", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "rep", F.coalesce("h", "d", "s", "a")).select(
        "id", "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", F.when(F.col("rep.lower") > MAX_BAD_RATE, "block").otherwise("allow")).alias("verdict"),
        F.col("rep.rate").alias("bad_rate"))
