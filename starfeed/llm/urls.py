"""Judge URLs by host rules and by a list of blocked URLs.

The list may be far larger than memory. A blocked Bloom filter of its canonical
URLs lets most pages pass at once; the few possible hits go to an exact join,
which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm.tables import BlockedBloom, read_corpus, store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host and path prefix, verdict)
PAGE_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block"))
#: Words of spam, in host names and in the text of pages.
SPAM_WORDS = ("casino", "bets", "pills", "poker", "viagra", "porn")
#: A page is spam if it has so many spam words, and at least one among so many words.
LEAST_SPAM_WORDS, ONE_SPAM_WORD_IN = 3, 50


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    host = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """The URL without scheme, ``www.``, fragment, tracking parameters and closing slash; null for no URL."""
    query = F.regexp_extract(url, "^[^?#]*\\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"),
                                 lambda p: ~p.rlike("^(utm_[^=]*|ref|gclid|fbclid)(=|$)") & (p != "")))
    place = F.concat(F.regexp_replace(host_of(url), "^www\\.|:(80|443)$", ""),
                     F.regexp_replace(path_of(url), "/+$", ""))
    full = F.when(F.size(kept) > 0, F.concat(place, F.lit("?"), F.array_join(kept, "&"))).otherwise(place)
    return F.when(host_of(url) != "", full)


def rule_of(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path starts ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        own_host, _, rest = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def on_list(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """``pages`` with ``listed``: whether the canonical form of ``url`` is among those of ``listed``'s urls.

    A null url, or one without a host, is never listed.
    """
    keys = listed.select(canonical(F.col("url")).alias("_listed")).where("_listed IS NOT NULL").distinct()
    bloom = BlockedBloom(keys.select(F.xxhash64("_listed")))
    checked = pages.drop("listed").withColumn("_url", canonical(F.col("url")))
    checked = checked.withColumn("_possible", bloom.may_hold(F.when(F.col("_url").isNotNull(), F.xxhash64("_url"))))
    hits = checked.where("_possible")
    exact = hits.join(keys, hits["_url"] == keys["_listed"], "left").withColumn("listed", F.col("_listed").isNotNull())
    clear = checked.where("NOT _possible").withColumn("listed", F.lit(False))
    return exact.drop("_listed", "_url", "_possible").unionByName(clear.drop("_url", "_possible"))


def has_spam_host(url: Column) -> Column:
    """Whether a spam word stands in the host as a whole part between dots and hyphens."""
    return host_of(url).rlike(f"(^|[.@-])({'|'.join(SPAM_WORDS)})([.:-]|$)")


def is_spam(html: Column) -> Column:
    """Whether the text that a page shows is dense with spam words; false for null."""
    word = F.lit(f"(?i)\\b({'|'.join(SPAM_WORDS)})\\b")
    shown = F.regexp_replace(html, "(?is)<(script|style)\\b.*?</\\1\\s*>|<!--.*?-->|<[^>]*>", " ")
    n = F.regexp_count(shown, word)
    dense = (n >= LEAST_SPAM_WORDS) & (n * ONE_SPAM_WORD_IN >= F.regexp_count(shown, F.lit("\\S+")))
    # Few pages hold the words at all; only these are stripped of their tags.
    return F.coalesce(F.when(F.regexp_count(html, word) >= LEAST_SPAM_WORDS, dense), F.lit(False))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every crawled page: by the longest fitting rule, else by the list of blocked URLs.

    The list holds the URL of each crawled page that is spam by its text or its
    host. A page that was spam in one crawl is so blocked in all, also under
    another scheme or with tracking parameters. Without a column ``html``, hosts
    alone make the list. Columns: page_id, host, path, rule, verdict, listed.
    """
    crawled = read_corpus(spark, base_dir, "pages")
    spam = has_spam_host(F.col("url"))
    if "html" in crawled.columns:
        spam = spam | is_spam(F.col("html"))
    blocked = store(crawled.where(spam).select("url"), "blocked-urls")
    pages = crawled.select("page_id", "url")
    judged = (on_list(pages, blocked).withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
              .withColumn("rule", rule_of(F.col("host"), F.col("path"), PAGE_RULES)))
    by_rule = F.create_map(*[F.lit(x) for rule in PAGE_RULES for x in rule])
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), by_list).otherwise(by_rule[F.col("rule")])
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "listed")
