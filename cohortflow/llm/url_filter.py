"""URL filtering by explicit rules and by the reputation of hosts.

Pages whose URL no rule decides are judged by their host. Every page is first looked at by itself: it is
unwanted if its URL or a good part of its text consists of unwanted terms, or if its text has as many symbols
as words, as generated junk does. The host's share of unwanted pages is estimated
with a beta prior centred on the registered domain's estimate, which in turn is shrunk towards the
public suffix and that towards all pages. How strongly a level pulls is fitted to how much the units
below it differ (method of moments), so a host with two pages is judged by its surroundings and a
host with thousands by itself. A host is blocked only when the lower bound of its posterior share
exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import shared_dir

#: Verdict and the host and start of path that it covers.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Words that mark a page as unwanted, in its URL or when its text is full of them.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
#: Public suffixes of two labels; any other suffix is the last label.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "org.uk")
MAX_TERM_SHARE, MAX_SYMBOLS_PER_WORD = 0.02, 1.0
MAX_SHARE = 0.5
BOUND_SDS = 1.645
MIN_STRENGTH, MAX_STRENGTH = 1.0, 200.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    chosen = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")


def unwanted_page(url: Column, text: Column, terms: Sequence[str] = UNWANTED) -> Column:
    """Whether a page is unwanted, by its whole URL and its whole text; null if it has neither."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    named = F.regexp_count(text, F.lit(rf"(?i)\b({'|'.join(terms)})\b"))
    junk = (words > 0) & ((symbols >= MAX_SYMBOLS_PER_WORD * words) | (named >= MAX_TERM_SHARE * words))
    by_url = F.arrays_overlap(F.split(F.lower(url), "[^a-z0-9]+"), F.array(*[F.lit(t) for t in terms]))
    return F.when(url.isNotNull() | text.isNotNull(), F.coalesce(by_url, F.lit(False)) | F.coalesce(junk, F.lit(False)))


def _shrunk(units: DataFrame, key: str, parents: DataFrame, parent: str) -> DataFrame:
    """``units(key, parent, bad, n)`` with the strength of their prior and the posterior mean."""
    mean = F.col("prior")
    spread = units.join(parents, parent).groupBy(parent).agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * mean, 2)).alias("_seen"),
        F.sum(F.col("n") * mean * (1 - mean)).alias("_within"),
        F.sum(F.col("n") * (F.col("n") - 1) * mean * (1 - mean)).alias("_between"),
    )
    overlap = F.try_divide(F.col("_seen") - F.col("_within"), F.col("_between"))
    strength = F.coalesce(F.try_divide(1 - overlap, overlap), F.lit(MAX_STRENGTH))
    strength = F.when(overlap <= 0, MAX_STRENGTH).otherwise(F.greatest(F.lit(MIN_STRENGTH), F.least(F.lit(MAX_STRENGTH), strength)))
    fitted = parents.join(spread.select(parent, strength.alias("strength")), parent)
    posterior = (F.col("bad") + F.col("strength") * mean) / (F.col("n") + F.col("strength"))
    return units.join(fitted, parent).select(key, (F.col("n") + F.col("strength")).alias("weight"), posterior.alias("prior"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, share, lower): estimated share of unwanted pages per host and its lower bound.

    ``outcomes(host, bad)`` has a row per page; ``bad`` is null where nothing is known, and a host
    without any known page is judged by its domain alone.
    """
    last_two = F.substring_index("host", ".", -2)
    suffix = F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index("host", ".", -1))
    labels = F.size(F.split(suffix, "[.]")) + 1
    domain = F.array_join(F.slice(F.reverse(F.split("host", "[.]")), F.lit(1), labels), ".")
    hosts = (
        outcomes.groupBy("host")
        .agg(F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad"), F.count("bad").alias("n"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "bad", "n")
        .checkpoint()
    )
    total = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    domains = hosts.groupBy("domain", "suffix").agg(*total)
    suffixes = hosts.groupBy("suffix").agg(*total).withColumn("everything", F.lit(1))
    overall = suffixes.groupBy("everything").agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("prior"))
    by_suffix = _shrunk(suffixes, "suffix", overall, "everything").select("suffix", "prior")
    by_domain = _shrunk(domains, "domain", by_suffix, "suffix").select("domain", "prior")
    by_host = _shrunk(hosts, "host", by_domain, "domain")
    deviation = F.sqrt(F.col("prior") * (1 - F.col("prior")) / (F.col("weight") + 1))
    return by_host.select("host", F.col("prior").alias("share"), (F.col("prior") - BOUND_SDS * deviation).alias("lower"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, max_share: float = MAX_SHARE) -> DataFrame:
    """(page_id, host, path, rule, verdict, unwanted_share) for every row of ``pages(page_id, url, html)``.

    The longest fitting rule decides; without one the host's reputation does. Pages without ``html``, or a
    table without that column, are known by their URLs alone. A null URL or one
    without ``://`` has an empty host and path and is allowed. Repeated rows get equal verdicts.
    """
    url = F.col("url").cast("string")
    parsed = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    html = F.col("html").cast("string") if "html" in pages.columns else F.lit(None).cast("string")
    texts = pages.select(url.alias("url"), visible_text(html).alias("text"))
    outcomes = texts.select(url_host(F.col("url")).alias("host"), unwanted_page(F.col("url"), F.col("text")).alias("bad")).where("host <> ''")
    reputation = host_reputation(outcomes).checkpoint()
    judged = parsed.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).join(reputation, "host", "left")
    by_host = F.when((F.col("host") != "") & (F.col("lower") > max_share), "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", by_host).alias("verdict"),
        F.col("share").alias("unwanted_share"),
    )


def filtered_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts on the URLs of the whole ``pages`` table."""
    shared_dir(spark)
    return filter_urls(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"))
