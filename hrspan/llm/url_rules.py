"""Judging urls by given rules, and by rules mined from what those decide.

Given rules name a host and a path and block or allow what lies below them. They rarely cover all
urls. FP-growth mines which combinations of url tokens (parts of the host and of the path) go with either verdict. Its
confidence is the share of all urls with these tokens that have the verdict, so urls without one count against a rule.
Combinations that are frequent and certain enough, and clearly more so than urls are on the whole, become rules for the rest.

Mined rules are matched by an inverted index from tokens to rules. Urls that have the same tokens of
the index are matched once; how many such sets there are depends on the rules, not on the urls.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrspan.llm.storage import stored

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.6
#: Confidence of a rule over the share of its verdict among all urls.
MIN_LIFT = 1.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z in lower case) and path of a url, without query and
    fragment; both empty for a null or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def given_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits: a rule holds for its host and
    all subdomains, for paths that start with its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of the host (``h:net``) and of the path (``p:en``)."""
    named = lambda kind, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))
    return F.array_distinct(F.concat(named("h:", F.split(host, r"\.")), named("p:", F.split(path, "/"))))


def mine_rules(urls: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT) -> DataFrame:
    """Association rules from tokens to verdicts: ``tokens, verdict, confidence, support``.

    ``urls`` has ``tokens`` (distinct) and ``verdict``, null where none is known. Kept are rules whose tokens and verdict occur
    together in ``min_support`` of the rows, with at least ``min_confidence`` and ``min_lift``, and that are more certain than every rule
    for the same verdict with some of their tokens."""
    known = F.filter(F.array(F.concat(F.lit("="), "verdict")), lambda x: x.isNotNull())
    items = stored(urls.select(F.concat("tokens", known).alias("items")), "transactions")
    total = items.count()
    if not total:
        return urls.select("tokens", "verdict", F.lit(0.0).alias("confidence"), F.lit(0).cast("long").alias("support"))
    frequent = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).freqItemsets
    is_verdict = lambda x: x.startswith("=")
    sets = frequent.select(
        F.array_sort(F.filter("items", lambda x: ~is_verdict(x))).alias("tokens"),
        F.substring(F.try_element_at(F.filter("items", is_verdict), F.lit(1)), 2, 100).alias("verdict"),
        "freq",
    )
    sets = stored(sets, "itemsets")
    alone = sets.where("verdict IS NULL").select("tokens", F.col("freq").alias("all"))
    share = sets.where("size(tokens) = 0").select("verdict", (F.col("freq") / total).alias("share"))
    rules = sets.where("verdict IS NOT NULL").join(alone, "tokens").join(share, "verdict")
    rules = rules.select("tokens", "verdict", (F.col("freq") / F.col("all")).alias("confidence"), F.col("freq").alias("support"), "share")
    rules = stored(rules.where((F.col("confidence") >= min_confidence) & (F.col("confidence") >= min_lift * F.col("share"))).drop("share"), "rules")
    # A simpler rule is met through any of its tokens.
    part = rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("fewer"), "verdict", F.col("confidence").alias("simpler"))
    whole = rules.withColumn("token", F.explode("tokens"))
    covered = whole.join(part, ["token", "verdict"]).where(
        "size(fewer) < size(tokens) AND size(array_except(fewer, tokens)) = 0 AND simpler >= confidence"
    )
    return rules.join(covered.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def match_rules(sets: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Verdict for each distinct ``tokens``: that of the matching rule with the highest confidence, then
    support, then number of tokens; ``default`` if none matches."""
    index = rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    met = sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    met = met.groupBy("tokens", "needed", "verdict", "confidence", "support").count().where("count = size(needed)")
    best = met.groupBy("tokens").agg(F.max(F.struct("confidence", "support", F.size("needed"), "verdict", "needed")).alias("best"))
    return sets.join(best, "tokens", "left").select(
        "tokens", F.coalesce("best.verdict", F.lit(default)).alias("verdict"), F.col("best.needed").alias("mined_rule")
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow", min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Judge every url of ``pages`` (``page_id, url``): ``page_id, host, path, rule, verdict, mined_rule``.

    ``rule`` is the given rule that fits, else null; then the verdict is that of the mined rule, whose
    tokens ``mined_rule`` holds, or ``default``. Null urls and texts that are none have an empty host
    and path, and the default. Each row is judged on its own, so repeated rows and equal ids are all returned.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", given_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    given = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()]) if rules else F.lit(None).cast("string")
    urls = urls.withColumn("given", given)
    mined = mine_rules(urls.select("tokens", F.col("given").alias("verdict")), min_support, min_confidence)
    mined = stored(mined, "mined")
    # At most (tokens of a url / min_support) tokens are frequent enough to be in a rule.
    known = [row[0] for row in mined.select(F.explode("tokens")).distinct().collect()]
    some = F.array_sort(F.array_intersect("tokens", F.array(*map(F.lit, known)).cast("array<string>")))
    urls = urls.withColumn("tokens", F.when(F.col("given").isNull(), some))
    verdicts = match_rules(urls.select("tokens").where("size(tokens) > 0").distinct(), mined, default).withColumnRenamed("verdict", "mined")
    # Urls that need no mined rule or have no token of one match nothing; keys of their own spread them over tasks.
    apart = F.array(F.concat(F.lit("-"), F.pmod(F.xxhash64("page_id", "path"), F.lit(10_000)).cast("string")))
    judged = urls.withColumn("tokens", F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(apart)).join(verdicts, "tokens", "left")
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("given", "mined", F.lit(default)).alias("verdict"), F.when(F.col("given").isNull(), F.col("mined_rule")).alias("mined_rule")
    )
