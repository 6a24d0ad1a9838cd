"""Judge URLs by host rules and, where none fits, by character models.

Two smoothed character models of variable order are learned from the URLs that the rules accept and
reject. The mean log-likelihood ratio per character of any other URL is compared with a threshold
that is calibrated on the URLs with rules. Characters are reduced to 41 symbols and contexts have
at most two of them, so the table of weights has at most 41 ** 3 rows at any corpus size.

Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeloom.llm.common import staged, table

# (host, path, verdict): a rule fits the host and its subdomains.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty if it has no ``://`` or is null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, CAPITALS, SMALL), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    fits = [
        F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits)


def symbols(url: Column) -> Column:
    """A URL in at most 41 symbols: small letters, 0 for any digit, the signs of URLs, * for the rest,
    ^^ before and $ after it. Runs of digits count as one."""
    text = F.regexp_replace(F.lower(url), r"[0-9]+", "0")
    return F.concat(F.lit("^^"), F.regexp_replace(text, r"[^a-z0./:?=&_%+-]", "*"), F.lit("$"))


def trigrams(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3)))


def log_probability(counts: DataFrame, n: str) -> Column:
    """The log-probability of each trigram's last symbol after the other two. Each order is
    interpolated with the next lower one by how many different symbols follow its context."""
    a, b = Window.partitionBy(F.substring("gram", 1, 2)), Window.partitionBy(F.substring("gram", 2, 1))
    last, pair, everything = Window.partitionBy(F.substring("gram", 3, 1)), Window.partitionBy(F.substring("gram", 2, 2)), Window.partitionBy(F.lit(0))
    seen = F.when(F.col(n) > 0, 1).otherwise(0)
    p0 = (F.sum(n).over(last) + 1) / (F.sum(n).over(everything) + 41)
    kinds1 = F.size(F.collect_set(F.when(F.col(n) > 0, F.substring("gram", 3, 1))).over(b)) + 1
    p1 = (F.sum(n).over(pair) + kinds1 * p0) / (F.sum(n).over(b) + kinds1)
    kinds2 = F.sum(seen).over(a) + 1
    return F.log((F.col(n) + kinds2 * p1) / (F.sum(n).over(a) + kinds2))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict for every URL.

    Returns one row per row of ``pages``: ``page_id, host, path, rule`` (host and path of the longest
    rule that fits, or null), ``verdict`` (``allow`` or ``block``) and ``score`` (how much likelier a
    character is in accepted URLs than in rejected ones, as a mean log ratio, less the threshold). Without a rule,
    0 or more is allowed. Null URLs have the score null and are blocked. If the rules accept or reject
    no URL at all, there is nothing to learn from and all others are allowed. Further columns are
    ignored.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", F.col("url").cast("string").alias("url")).select("page_id", host.alias("host"), path.alias("path"), symbols(F.col("url")).alias("symbols"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    # URLs that read the same are scored once, however many pages have them.
    allowed, blocked = (F.sum(F.when(F.col("fit.verdict") == v, 1).otherwise(0)) for v in ("allow", "block"))
    urls = staged(judged.where("symbols is not null").groupBy("symbols").agg(allowed.alias("allowed"), blocked.alias("blocked")), "urls")
    grams = urls.select("symbols", "allowed", "blocked", F.explode(trigrams(F.col("symbols"))).alias("gram"))
    counts = grams.groupBy("gram").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    weights = staged(counts.select("gram", (log_probability(counts, "allowed") - log_probability(counts, "blocked")).alias("weight")), "url-weights")
    # At most 41 ** 3 weights, see above.
    scores = staged(grams.join(F.broadcast(weights), "gram").groupBy("symbols", "allowed", "blocked").agg(F.avg("weight").alias("ratio")), "url-scores")
    # Equally many standard deviations from the mean of either kind.
    mean = lambda n: F.sum(F.col("ratio") * F.col(n)) / F.nullif(F.sum(n), F.lit(0))
    spread = lambda n: F.sqrt(F.greatest(F.sum(F.col("ratio") ** 2 * F.col(n)) / F.nullif(F.sum(n), F.lit(0)) - mean(n) ** 2, F.lit(1e-12)))
    good, bad, good_spread, bad_spread = scores.agg(mean("allowed"), mean("blocked"), spread("allowed"), spread("blocked")).first()
    threshold = float("-inf") if good is None or bad is None else (good * bad_spread + bad * good_spread) / (good_spread + bad_spread)
    score = F.col("ratio") - F.lit(threshold)
    own = F.when(score >= 0, "allow").otherwise("block")
    return judged.join(scores.select("symbols", "ratio"), "symbols", "left").select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), score.alias("score"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return judge_urls(table(spark, sf_dir, "pages"))
