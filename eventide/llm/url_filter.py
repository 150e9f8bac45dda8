"""URL filtering by curated rules, extended by association rules mined from them.

The curated rules settle many URLs and so label them. FP-growth finds which
combinations of URL tokens go with the label ``block`` or ``allow``. Rules that are
frequent and confident enough, and say more than a shorter one, then judge the
URLs that no curated rule covers. They are matched by an inverted index from
tokens to rules.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import ascii_lower, broadcast_if_small, cut_lineage
from eventide.sources.tables import read_table

#: (verdict, host, start of the path)
CURATED = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SUPPORT, CONFIDENCE = 0.005, 0.8
#: Tokens mined together. Longer URLs are mined in overlapping windows of this
#: many, which bounds the combinations a single URL can give.
WINDOW = 8
MAX_BROADCAST = 1_000_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules=CURATED) -> Column:
    """The longest rule that fits, as struct<length, rule, verdict>, else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fitting = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(
        F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, h, p in rules]
    return F.array_max(F.array(*fitting))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels with their place from the right, and the path's words.

    Numbers in a path all read ``#``, so that pages of one site look alike.
    """
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda t, i: F.concat(i.cast("string"), F.lit("."), t))
    words = F.transform(F.split(ascii_lower(path), r"[^0-9a-z\x80-\x{10FFFF}]+"),
                        lambda t: F.concat(F.lit("/"), F.regexp_replace(t, r"^\d+$", "#")))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda t: ~t.isin("0.", "/")))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Association rules (tokens, verdict, confidence, support) from (tokens, verdict or null).

    URLs without a verdict count against a rule's confidence, so a site isn't
    blocked merely because the labelled part of it is.
    A rule goes if one with a token less has the same verdict at no less
    confidence. Their number is bounded by ``2 ** WINDOW / support``.
    """
    tokens = F.col("tokens")
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - WINDOW + 1, F.lit(1)), F.lit(WINDOW // 2))
    windows = F.array_distinct(F.concat(F.transform(starts, lambda i: F.slice(tokens, i, WINDOW)),
                                        F.array(F.slice(tokens, F.greatest(F.size(tokens) - WINDOW + 1, F.lit(1)), WINDOW))))
    baskets = labelled.select(F.explode(windows).alias("w"), "verdict").select(
        F.array_compact(F.concat("w", F.array(F.concat(F.lit("="), "verdict")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    verdict = F.col("consequent")[0]
    rules = cut_lineage(model.associationRules.where(
        verdict.startswith("=") & ~F.exists("antecedent", lambda t: t.startswith("=")))
        .select(F.sort_array("antecedent").alias("tokens"), F.substring(verdict, 2, 99).alias("verdict"),
                "confidence", "support"))
    shorter = rules.select(F.col("tokens").alias("rest"), "verdict", F.col("confidence").alias("before"))
    idle = (rules.select("tokens", "verdict", "confidence", F.explode(F.transform(
        "tokens", lambda t: F.array_remove("tokens", t))).alias("rest"))
        .join(shorter, ["rest", "verdict"]).where("before >= confidence").select("tokens", "verdict").distinct())
    return rules.join(idle, ["tokens", "verdict"], "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The best rule (struct ``mined``) for each (host, path, tokens) that one matches.

    The index lists the rules of each token; a rule matches where all its
    tokens met. The most confident wins, then the most frequent.
    """
    best = F.struct("confidence", "support", F.array_join("tokens", " ").alias("tokens"), "verdict")
    index = cut_lineage(rules.select(best.alias("mined"), F.size("tokens").alias("size"),
                                     F.explode("tokens").alias("token")))
    return (urls.select("host", "path", F.explode("tokens").alias("token"))
            .join(broadcast_if_small(index, MAX_BROADCAST), "token")
            .groupBy("host", "path", "mined", "size").agg(F.count("*").alias("met")).where("met = size")
            .groupBy("host", "path").agg(F.max("mined").alias("mined")))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=CURATED) -> DataFrame:
    """One row per page: id, host, path, the curated rule or null, verdict, and the mined tokens used.

    Without any matching rule a URL is allowed. Null URLs and those without
    ``://`` have an empty host and path. Each distinct URL is judged once, so a
    URL that fills a large share of the rows costs no more; repeated rows and
    rows without an id are returned each.
    """
    url = F.col(url_col)
    pages = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    urls = pages.select("host", "path").distinct().select(
        "*", curated_rule(F.col("host"), F.col("path"), rules).alias("curated"),
        url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    urls = cut_lineage(urls)
    open_urls = urls.where("curated IS NULL").select("host", "path", "tokens")
    mined = match_rules(open_urls, mine_rules(urls.select("tokens", "curated.verdict")))
    return pages.join(mined, ["host", "path"], "left").withColumn(
        "curated", curated_rule(F.col("host"), F.col("path"), rules)).select(
        F.col("id").alias(id_col), "host", "path", "curated.rule",
        F.coalesce("curated.verdict", "mined.verdict", F.lit("allow")).alias("verdict"),
        F.col("mined.tokens").alias("mined"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(read_table(spark, sf_dir, "pages", ["page_id", "url"]))
