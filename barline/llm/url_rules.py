"""URL filter: listed host and path rules first, mined association rules for the rest.

Frequent-pattern growth finds combinations of URL tokens that go with a label in labelled URLs.
Rules with too little support or confidence are dropped; the others are kept in an inverted index
under their rarest token, so a URL is only compared with rules that one of its tokens posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?``, ``#``; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple:
    """The longest fitting rule and its verdict, both null if none fits.

    ``rules`` is a short hand-kept list of (verdict, ``host/path``).
    """
    name = verdict = F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda x: len(x[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the parts of the host, and path parts with a letter; marked by kind."""
    parts = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.filter(F.split(path, "/"), lambda x: x.rlike(r"^\D*\p{L}\D*$")),
                        lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.concat(parts, steps))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(posted, tokens, label, confidence, support)`` from ``labelled(tokens, label)``.

    A rule says that URLs with all of ``tokens`` have ``label``. Null labels are left out; no
    labelled rows give no rules.
    """
    items = labelled.where("label is not null").select(
        F.array_union("tokens", F.array(F.concat(F.lit("label:"), "label"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = stored(model.associationRules.where(
        "consequent[0] like 'label:%' and not exists(antecedent, x -> x like 'label:%')")
        .select(F.array_sort("antecedent").alias("tokens"),
                F.expr("substring(consequent[0], 7)").alias("label"), "confidence", "support"),
        "url_rules")
    often = stored(model.freqItemsets.where("size(items) = 1")
                   .select(F.col("items")[0].alias("token"), "freq"), "url_tokens")
    rarest = (rules.select("tokens", "label", F.explode("tokens").alias("token")).join(often, "token")
              .groupBy("tokens", "label").agg(F.min_by("token", F.struct("freq", "token"))
                                              .alias("posted")))
    return rules.join(rarest, ["tokens", "label"]).select(
        "posted", "tokens", "label", "confidence", "support")


def fitting_rules(url_sets: DataFrame, mined: DataFrame) -> DataFrame:
    """``url_sets(url_set, ...)`` with every mined rule whose tokens are all in ``url_set``."""
    return (url_sets.withColumn("posted", F.explode("url_set")).join(mined, "posted")
            .where("size(array_except(tokens, url_set)) = 0"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow",
               labelled: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, mined_tokens)`` for every page.

    The longest listed rule decides. Where none fits, the mined rule with the highest confidence
    does (then support, then more tokens), and ``default`` where no mined rule fits either.
    ``labelled(url, label)`` are the URLs to mine; without it, all pages, where those that no listed
    rule decides are examples of ``default``. So a listed path doesn't block the rest of its domain.
    Null and malformed URLs have empty host and path, and so get the default. Rows that repeat a
    ``page_id`` are judged by their own URL.
    """
    def parsed(table: DataFrame) -> DataFrame:
        table = table.withColumn("url", F.col("url").cast("string"))
        return (table.withColumn("host", url_host(F.col("url")))
                .withColumn("path", url_path(F.col("url"))))

    name, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    judged = stored(parsed(pages.select("page_id", "url")).withColumn("rule", name)
                    .withColumn("listed", verdict)
                    .withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
                    .drop("url"), "judged_urls")
    if labelled is None:
        examples = judged.select("tokens", F.coalesce("listed", F.lit(default)).alias("label"))
    else:
        examples = parsed(labelled).select(
            url_tokens(F.col("host"), F.col("path")).alias("tokens"), "label")
    mined = mine_rules(examples)
    if labelled is None:
        # A rule that only pages without a listed rule speak for says no more than the default.
        listed_sets = judged.where("listed is not null").select(
            F.col("tokens").alias("url_set"), "listed").distinct()
        mined = (fitting_rules(listed_sets, mined).where("label = listed")
                 .select(*mined.columns).distinct())
    # Equal token sets are matched once, however many pages share them.
    open_sets = judged.where("rule is null").select(F.col("tokens").alias("url_set")).distinct()
    best = (fitting_rules(open_sets, mined).groupBy("url_set")
            .agg(F.max(F.struct("confidence", "support", F.size("tokens").alias("n"), "label",
                                "tokens")).alias("best")))
    found = judged.join(best, (F.col("tokens") == F.col("url_set")) & F.col("rule").isNull(), "left")
    return found.select(
        "page_id", "host", "path", "rule",
        F.coalesce("listed", "best.label", F.lit(default)).alias("verdict"),
        F.col("best.tokens").alias("mined_tokens"))
