"""A URL filter: rules for hosts and paths, and a character model for all other URLs.

URLs that rules accept or reject train two smoothed Markov models over the
characters of host and path. A character's probability follows its two
predecessors as far as they were seen, and falls back to one or none. A URL
without a rule is judged by the difference of its log-likelihoods per character,
against a threshold halfway between those of accepted and rejected URLs. All of it
is DataFrame expressions; with 32 kinds of characters the models have at most
32,768 rows, which are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 32
BACKOFF = 5.0


@dataclass
class Rule:
    """A verdict for a host with its subdomains, from a path on."""

    verdict: str
    text: str

    @property
    def host(self) -> str:
        return self.text.partition("/")[0]

    @property
    def path(self) -> str:
        return self.text[len(self.host) :]


def url_part(url: str, group: int) -> Column:
    """Host (1) or path (2) as written; empty for null and for URLs without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def best_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        on_host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = on_host & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams() -> Column:
    """Each character of host and path with the two before it; digits count as one
    character, and so do all signs other than ``.``, ``/`` and ``-``."""
    plain = F.translate(F.concat("host", "path"), UPPER + "123456789", LOWER + "0" * 9)
    chars = F.split(F.concat(F.lit("^^"), F.regexp_replace(plain, "[^a-z0./-]", "?")), "")
    ends = F.slice(chars, 3, F.greatest(F.size(chars) - 2, F.lit(0)))
    return F.transform(ends, lambda last, k: F.concat(F.get(chars, k), F.get(chars, k + 1), last))


def character_model(grams: DataFrame) -> DataFrame:
    """``gram, ratio`` from rows of ``gram, verdict``: how much likelier the last
    character is after the others in accepted URLs than in rejected ones."""
    counts = grams.groupBy("gram").agg(*(F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")))
    total = counts.agg(*(F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in ("allow", "block"))).first()
    places = {"pair": (1, 2), "middle": (2, 1), "tail": (2, 2), "last": (3, 1)}
    counts = counts.withColumns({name: F.substring("gram", *place) for name, place in places.items()})

    def log_probability(verdict: str) -> Column:
        def seen(part: str) -> Column:
            return F.sum(verdict).over(Window.partitionBy(part))

        alone = (seen("last") + 1) / (total[verdict] + SYMBOLS)
        after_one = (seen("tail") + BACKOFF * alone) / (seen("middle") + BACKOFF)
        return F.ln((F.col(verdict) + BACKOFF * after_one) / (seen("pair") + BACKOFF))

    return counts.select("gram", (log_probability("allow") - log_probability("block")).alias("ratio"))


def filter_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``<id_col>, host, path, rule, verdict`` for every row, and the model's ``score``.

    The verdict is that of the longest rule that fits, else ``allow`` where the
    score reaches the threshold. Without accepted or without rejected URLs
    there is nothing to compare, and all URLs without a rule are allowed; so are
    null URLs and those without host and path. Other columns are ignored.
    """
    spark = pages.sparkSession
    lower_host = F.translate(url_part(url_col, 1), UPPER, LOWER)
    parsed = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), lower_host.alias("host"), url_part(url_col, 2).alias("path"))
    path = scratch_path(spark, "urls")
    parsed.select("*", best_rule(rules).alias("best")).select("row", "id", "host", "path", "best.*").write.parquet(path)
    urls = spark.read.parquet(path)
    grams = urls.select("row", "verdict", F.explode(_grams()).alias("gram"))
    path = scratch_path(spark, "character-model")
    character_model(grams).write.parquet(path)
    scores = grams.join(F.broadcast(spark.read.parquet(path)), "gram").groupBy("row", "verdict").agg(F.avg("ratio").alias("score"))
    path = scratch_path(spark, "url-scores")
    scores.write.parquet(path)
    scores = spark.read.parquet(path)
    known = {r["verdict"]: r["score"] for r in scores.groupBy("verdict").agg(F.avg("score").alias("score")).collect()}
    judged = F.lit("allow")
    if "allow" in known and "block" in known:
        judged = F.when(F.col("score") < (known["allow"] + known["block"]) / 2, "block").otherwise("allow")
    return urls.join(scores.drop("verdict"), "row", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score"
    )
