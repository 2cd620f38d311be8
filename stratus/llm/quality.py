"""Quality rules for documents, with a verdict for each host from all its documents.

Each text is measured with column expressions, no Python.  A host's share of
failing documents is drawn towards the share usual among hosts, the more so the
fewer documents it has; the strength comes from how much hosts differ (a beta
prior fitted by moments).  Documents of hosts that fail as a whole are rejected
even if they pass on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.sinks.scratch import Scratch

#: White space between words: space and the ASCII control spaces.
SPACES = " \t\n\x0b\f\r"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: A host is rejected when more than this share of its documents is expected to fail.
HOST_LIMIT = 0.8


@dataclass(frozen=True)
class BetaPrior:
    """Failing and passing documents that a host is credited with before its own count."""

    failed: float
    passed: float


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))


def repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that the text has at least twice.

    Windows are told apart by 64-bit hashes.  Only texts with an equal pair of
    them go on to sort their windows.
    """

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(order: Column) -> Column:
            # Outside the array, get() is NULL, which counts as different.
            return F.filter(
                order, lambda x, k: (F.get(order, k - 1)["h"] == x["h"]) | (F.get(order, k + 1)["h"] == x["h"])
            )

        spans = F.transform(let(placed, starts), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            F.size(F.array_distinct(F.flatten(spans)))
        )

    places = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, covered))


def measures(text: Column) -> Column:
    """A struct of counts over the whole text; a NULL text has no words."""
    value = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(value, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return let(words_of(value), of_words)


def fails(m: Column) -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])


def beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit the prior to the hosts' failure rates (columns ``failed`` and ``n``) by moments."""
    rate = F.col("failed") / F.col("n")
    # One row: sums over all hosts, weighted by their documents.
    hosts_n, n, failed, squares, own = hosts.agg(
        F.count("*"), F.sum("n"), F.sum("failed"), F.sum(F.col("n") * rate * rate), F.sum(F.col("n") * F.col("n"))
    ).first()
    if not n:
        return BetaPrior(0.5, 0.5)
    mean = min(max(failed / n, 1e-4), 1 - 1e-4)
    even = mean * (1 - mean)
    # What remains of the hosts' spread after the spread of chance alone.
    freedom = n - own / n
    spread = (n * max(squares / n - mean * mean, 0.0) - (hosts_n - 1) * even) / freedom if freedom > 0 else 0.0
    share = min(max(spread / even, 1e-3), 0.5)
    strength = 1 / share - 1
    return BetaPrior(mean * strength, (1 - mean) * strength)


def rejected_hosts(judged: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """``host`` for each host whose expected failure rate is over ``limit``.

    ``judged`` has a row per document with ``host`` and ``base_failed``.  Counts
    are combined before the shuffle, so a host with most documents is no burden.
    """
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    prior = beta_prior(hosts)
    expected = (F.col("failed") + prior.failed) / (F.col("n") + prior.failed + prior.passed)
    return hosts.where(expected > limit).select("host")


def judge(
    docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", host: str = "source"
) -> DataFrame:
    """Counts and verdict for each row of ``docs``.

    Returns ``doc_id``, the five counts of ``measures``, ``base_failed`` and
    ``kept``.  Rows without a host are judged on their own; repeated rows are
    each judged; an empty table gives an empty result; other columns are ignored.
    """
    measured = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), measures(F.col(text)).alias("m")
    )
    scored = scratch.keep(measured.select("doc_id", "host", "m.*", fails(F.col("m")).alias("base_failed")), "scored")
    hosts = rejected_hosts(scored).withColumn("host_failed", F.lit(True))
    kept = ~F.col("base_failed") & F.col("host_failed").isNull()
    return scored.join(hosts, "host", "left").withColumn("kept", kept).drop("host", "host_failed")


def keep_good(docs: DataFrame, scratch: Scratch, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, columns unchanged.

    Each text is measured once: rows are stored with their verdict, those that fail
    on their own without their columns, and the hosts' records are counted from there.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), F.col(text).alias("text"))
    judged = whole.select("row", "host", fails(measures(F.col("text"))).alias("base_failed"))
    stored = scratch.keep(judged.withColumn("row", F.when(~F.col("base_failed"), F.col("row"))), "judged")
    hosts = scratch.keep(rejected_hosts(stored.select("host", "base_failed")), "rejected-hosts")
    return stored.where(~F.col("base_failed")).join(hosts, "host", "left_anti").select("row.*")
