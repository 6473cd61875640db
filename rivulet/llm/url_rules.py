"""Allow and block lists of hosts and paths, looked up by hash.

Each URL expands into its host suffixes and leading directories
(``a.example.net/en/x`` into ``a.example.net/``, ``a.example.net/en/``,
``example.net/``, ...). These meet the rules in an equi-join on a short hash
prefix; full digests and the rule's whole path then confirm a match, and the
longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text import UPPER

PREFIX_DIGITS = 8  # hex digits of the SHA-256 digest that the join uses


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*+", 0)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*+([^?#]*+)", 1), F.lit(""))


def _keyed(df: DataFrame) -> DataFrame:
    digest = F.sha2("key", 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, *, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Verdict of the longest rule that fits each URL.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``. A
    rule fits its host and all subdomains where the URL's path starts with
    the rule's. Of two equally long rules the greater verdict counts, so
    ``block`` beats ``allow``. Null or incomplete rules fit nothing.

    Returns one row per page: ``row`` (the page as a struct), ``host``,
    ``path``, ``rule`` (host and path, or null) and ``verdict``
    (``default`` without a rule). Null URLs and those without ``://`` have an
    empty host and path. Equal URLs are judged once.
    """
    usable = rules.where("host is not null and path is not null and verdict is not null")
    # No expansion can match beyond the deepest rule, which also bounds very long URLs.
    deepest = usable.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/"))).alias("parts")
    ).first()
    labels_at_most, parts_at_most = deepest.labels or 0, (deepest.parts or 1) - 1
    listed = _keyed(usable.withColumn("key", F.concat("host", F.regexp_extract("path", r"(?s)^.*/", 0))))

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), F.col(f"`{url_column}`").alias("url"))
    urls = rows.select("url").where("url is not null").distinct()
    parsed = urls.select("url", url_host(F.col("url")).alias("url_host"), url_path(F.col("url")).alias("url_path"))
    labels, parts = F.split("url_host", r"\."), F.split("url_path", "/")

    def upto(count: Column) -> Column:
        return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))

    suffixes = F.transform(
        upto(F.least(F.size(labels), F.lit(labels_at_most))), lambda i: F.array_join(F.slice(labels, -i, i), ".")
    )
    directories = F.transform(
        upto(F.least(F.size(parts) - 1, F.lit(parts_at_most))), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))
    )
    expanded = parsed.withColumn("suffix", F.explode(suffixes)).withColumn("directory", F.explode(directories))
    expanded = _keyed(expanded.withColumn("key", F.concat("suffix", "directory")))
    matches = expanded.alias("u").join(listed.alias("r"), "short").where(
        (F.col("u.digest") == F.col("r.digest")) & F.startswith("url_path", "path")
    )
    rule = F.concat("host", "path")
    best = matches.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("length"), "verdict", rule.alias("rule"))).alias("best"))
    return rows.join(best, "url", "left").select(
        "row",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
