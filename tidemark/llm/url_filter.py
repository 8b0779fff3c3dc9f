"""URL filter: rules first, then a character language-model ratio.

Rules allow or block whole hosts and paths.  The URLs they decide teach two
smoothed variable-order Markov models, one of accepted and one of rejected URLs.
Every other URL is judged by the difference of its log-likelihoods per character,
against a threshold calibrated on decided URLs that the models did not learn from.
The models read whole URLs, with what follows the path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stages import stored
from tidemark.sources.tables import read_table

ORDER = 4  # characters of context
SMOOTHING = 2.0
ALPHABET = 128
EDGE = "\x02"
HELD_OUT = 4  # one in so many decided URLs calibrates the threshold
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both are empty for a null URL or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = rule.fits(host, path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def character_ratios(counts: DataFrame) -> DataFrame:
    """For each character in context, the log-ratio of its chances in accepted and rejected URLs.

    ``counts`` has gram (``ORDER`` characters and the one after them), allow and
    block (how often it occurs in URLs of either kind).  Each order's estimate is
    smoothed with that of the next shorter context, down to equal chances.
    """
    kinds = ("allow", "block")
    shorter = None
    for order in range(ORDER + 1):
        gram = F.substring("gram", ORDER + 1 - order, order + 1)
        own = counts.groupBy(gram.alias("gram")).agg(*[F.sum(k).alias(k) for k in kinds])
        before = own.groupBy(F.substring("gram", 1, order).alias("context")).agg(*[F.sum(k).alias(f"{k}_all") for k in kinds])
        table = own.withColumn("context", F.substring("gram", 1, order)).join(before, "context")
        if shorter is None:
            table = table.withColumns({f"{k}_less": F.lit(1.0 / ALPHABET) for k in kinds})
        else:
            table = table.withColumn("less", F.substring("gram", 2, order)).join(shorter.withColumnRenamed("gram", "less"), "less")
        chance = {k: (F.col(k) + SMOOTHING * F.col(f"{k}_less")) / (F.col(f"{k}_all") + SMOOTHING) for k in kinds}
        shorter = table.select("gram", *[chance[k].alias(f"{k}_less") for k in kinds])
    return shorter.select("gram", F.log(F.col("allow_less") / F.col("block_less")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule, verdict (allow or block) and ratio.

    ``ratio`` is the log-likelihood difference per character.  The threshold lies
    between the mean ratios of accepted and rejected URLs, nearer to the kind that
    varies less.  A URL without host and anything after it is allowed, and so is every undecided
    URL as long as no held-out URLs of both kinds are decided by the rules.  Rows that repeat
    an id are judged each on their own.  An empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    after = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), after.alias("after"))
    parsed = stored(
        parsed.select("page_id", F.monotonically_increasing_id().alias("row"), "host", "path", "after", name.alias("rule"), verdict.alias("ruled")),
        "urls/parsed",
    )
    url = F.concat(F.lit(EDGE * ORDER), "host", "after", F.lit(EDGE))
    places = F.sequence(F.lit(1), F.length(url) - ORDER)
    # By its text, so that a URL that occurs again is on the same side.
    held_out = F.crc32(F.concat("host", "after")) % HELD_OUT == 0
    grams = parsed.filter("host <> '' or after <> ''").select(
        "row", F.when(~held_out, F.col("ruled")).alias("ruled"), F.explode(F.transform(places, lambda i: F.substring(url, i, F.lit(ORDER + 1)))).alias("gram")
    )
    counts = stored(
        grams.groupBy("gram").agg(F.count_if(F.col("ruled") == "allow").alias("allow"), F.count_if(F.col("ruled") == "block").alias("block")),
        "urls/counts",
    )
    ratios = stored(character_ratios(counts), "urls/ratios")
    scored = stored(grams.join(ratios, "gram").groupBy("row").agg(F.avg("ratio").alias("ratio")), "urls/scores")
    judged = parsed.join(scored, "row", "left")
    known = {r.ruled: r for r in judged.filter("ruled is not null").filter(held_out).groupBy("ruled").agg(F.avg("ratio").alias("mean"), F.stddev_pop("ratio").alias("spread")).collect()}
    accepted, rejected = known.get("allow"), known.get("block")
    undecided = F.lit("allow")
    if accepted and rejected and accepted["mean"] is not None and rejected["mean"] is not None:
        spread = accepted.spread + rejected.spread
        part = rejected.spread / spread if spread else 0.5
        threshold = rejected["mean"] + part * (accepted["mean"] - rejected["mean"])
        undecided = F.when(F.col("ratio") < threshold, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", undecided).alias("verdict"), "ratio")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page; see ``judge_urls``."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
