"""Allow and block rules for URLs, looked up by each rule's rarest literal token.

Testing every URL against every rule's regular expression would cost URLs times
rules.  Instead each rule is filed under the one of its literal tokens that
fewest URLs contain, a URL's tokens fetch the rules filed under them, and only
these run their expressions.  Everything is a join or a column expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates tokens in a host or path.
BETWEEN = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the start of a path, as in ``example.net/en/``.

    It fits the host itself and all its subdomains.  ``*`` in the path stands
    for any characters.
    """

    pattern: str
    verdict: str

    def expression(self) -> str:
        """The regular expression for a URL's host followed by its path."""
        return r"^(?:[^/]*\.)?" + ".*".join(map(re.escape, self.pattern.split("*")))

    def tokens(self) -> list[str]:
        """The tokens that every URL this rule fits has in full."""
        host, slash, path = self.pattern.partition("/")
        # What touches a wildcard or the end of the pattern may be part of a longer token.
        whole = re.findall(r"(?<![^\W_])(?<!\*)[^\W_]+(?=[^\w*]|_)", slash + path)
        return sorted({*re.findall(r"[^\W_]+", host), *whole})


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def file_rules(rules: Sequence[Rule], tokens: DataFrame) -> DataFrame:
    """Each rule with the one of its tokens that is rarest in ``tokens`` (a row per URL and token)."""
    spark = tokens.sparkSession
    rows = [(r.pattern, r.verdict, r.expression(), t) for r in rules for t in r.tokens()]
    filed = spark.createDataFrame(rows, "rule string, verdict string, expression string, token string")
    seen = tokens.join(filed.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))["token"]
    return filed.join(seen, "token", "left").groupBy("rule", "verdict", "expression").agg(rarest.alias("token"))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow", page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """Host, path, deciding rule and verdict for each row of ``pages``.

    Of the rules that fit, the longest decides; of equally long ones, the last in
    alphabetical order.  URLs that no rule fits have a NULL ``rule`` and the verdict
    ``default``, as have NULL values and those without ``://``.  Repeated URLs are
    judged once and each of their rows is returned; other columns are ignored.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url")).select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    found = F.array_distinct(F.split(F.concat("host", "path"), BETWEEN))
    tokens = parts.select("host", "path").distinct().select("host", "path", F.explode(found).alias("token"))
    fits = tokens.join(file_rules(rules, tokens), "token").where(F.expr("concat(host, path) RLIKE expression"))
    best = fits.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    )
    return parts.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
