"""Match URLs against allow and block rules using a sort-merge range join.

A key is a host with its labels reversed, followed by a path: ``org.example#/en/``. The keys
prefixed by a rule's key form an interval, and these intervals nest. All interval endpoints are
sorted together with the URL keys. A sweep line pushes a rule where its interval opens and pops it
where it closes, so the top of the stack is the longest prefix match for a key. Since rules also
cover subdomains, each URL is probed with the key of each of its parent domains.

Neither rules nor URLs are broadcast or compared pairwise, so both can be arbitrarily large.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    last,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
)

from starwharf.llm.rows import unpack_row, pack_row
from starwharf.operators.joins import join_lookups
from starwharf.storage import materialise, staged

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Matches credentials, a port and a trailing dot, none of which changes the site a host refers to.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(:[0-9]*)?\z"

# Event types, encoded as the change in stack height.
_PUSH, _LOOK, _POP = 1, 0, -1


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and a ``verdict`` to each page.

    ``pages`` has ``page_id`` and ``url``; ``rules`` follows ``RULE_SCHEMA``. A rule matches its host
    and all subdomains (ASCII case-insensitive) if its path is a prefix of the URL's path. The
    longest rule wins; ties go to the longer host and then to block.

    If no rule matches, ``rule`` is null. The host is then retried without credentials, port and
    trailing dot, so these cannot bypass a rule. If it still has no match, it gets ``default``.

    A URL that is null or has no ``://`` has an empty host and path. Any URL without a host is
    blocked. Long URLs are not truncated. Every row is returned, including duplicates and null ids,
    and empty input returns no rows. A null rule path is treated as empty; rules with no host or an
    unknown verdict are ignored. Other columns pass through unless an added column has the same name.
    """
    url = coalesce("url", lit(""))
    parsed_pages = pack_row(
        pages,
        page_id=col("page_id"),
        host=_ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    )
    intervals = _build_rule_intervals(rules)
    max_labels = (
        rules.agg(F.max(size(_reversed_host_labels(col("host"))))).first()[0] or 1
    )
    probes = _build_probes(parsed_pages.select("host", "path").distinct(), max_labels)
    with staged(_range_partition_events(intervals, probes), "url-events") as events:
        best_match = F.max(struct("as_written", "rule")).alias("best")
        matches = materialise(
            _sweep(events).groupBy("host", "path").agg(best_match), "url-verdicts"
        )

    fallback_verdict = when(col("host") == "", BLOCK).otherwise(default)
    verdicts = join_lookups(
        parsed_pages, [(matches, ["host", "path"])], spread_by="page_id"
    ).withColumns(
        {
            "rule": when(col("best.as_written"), col("best.rule.name")),
            "verdict": coalesce("best.rule.verdict", fallback_verdict),
        }
    )
    return unpack_row(verdicts, "host", "path", "rule", "verdict")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Deduplicate to one ``rule`` per ``key``, as a struct where greater means higher precedence."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = struct(
        length(concat(host, path)).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        concat(host, path).alias("name"),
    )
    valid_rules = rules.where((host != "") & col("verdict").isin(ALLOW, BLOCK))
    keyed_rules = valid_rules.select(
        _key(_reversed_host_labels(host), path).alias("key"), rule.alias("rule")
    )
    return keyed_rules.groupBy("key").agg(F.max("rule").alias("rule"))


def _build_probes(host_paths: DataFrame, max_labels: int) -> DataFrame:
    """Build probe keys for each host and path, one per domain suffix of up to ``max_labels`` labels."""
    host_variants = array_distinct(
        array("host", regexp_replace("host", _HOST_STRIP_PATTERN, ""))
    )
    depths = sequence(lit(1), least(size("labels"), lit(max_labels)))
    return (
        host_paths.withColumn("spelling", explode(host_variants))
        .withColumn("labels", _reversed_host_labels(col("spelling")))
        .withColumn("depth", explode(depths))
        .select(
            _key(F.slice("labels", 1, col("depth")), col("path")).alias("key"),
            lit(_LOOK).alias("change"),
            "host",
            "path",
            (col("spelling") == col("host")).alias("as_written"),
        )
    )


def _range_partition_events(intervals: DataFrame, probes: DataFrame) -> DataFrame:
    """Range-partition all events and add the partition id. A hot key can span several partitions."""
    # Byte 0xFF never occurs in UTF-8, so this sorts after every key prefixed by the rule's key.
    interval_end = concat("key", lit(b"\xff"))
    pushes = intervals.withColumn("change", lit(_PUSH))
    pops = intervals.withColumns({"key": interval_end, "change": lit(_POP)})
    events = pushes.unionByName(pops).unionByName(probes, allowMissingColumns=True)
    partitioned = events.repartitionByRange("key", desc("change"), "host")
    return partitioned.withColumn("range", spark_partition_id())


def _sweep(events: DataFrame) -> DataFrame:
    """Return the probes that fall in an interval, each with the ``rule`` on top of the stack.

    Each range starts by pushing the rules still open from earlier ranges, so it can be swept
    independently. At a given height, the top of the stack is the last rule pushed at that height.
    """
    carryover_pushes = (
        events.where(col("change") != _LOOK)
        .groupBy("rule")
        .agg(F.min("key"), F.min("range"), F.max("range"))
        .toDF("rule", "key", "opens", "closes")
        .where("opens < closes")
        .withColumn("range", explode(sequence(col("opens") + 1, "closes")))
        .select("key", "rule", lit(_PUSH).alias("change"), "range")
    )

    def running_window(*partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy("key", desc("change"))
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    pushed_rule = when(col("change") == _PUSH, col("rule"))
    return (
        events.unionByName(carryover_pushes, allowMissingColumns=True)
        .withColumn("height", F.sum("change").over(running_window("range")))
        .withColumn(
            "rule",
            last(pushed_rule, ignorenulls=True).over(running_window("range", "height")),
        )
        .where((col("change") == _LOOK) & col("rule").isNotNull())
    )


def _reversed_host_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return concat(array_join(labels, "."), lit("#"), path).cast("binary")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
