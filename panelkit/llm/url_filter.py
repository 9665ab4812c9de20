"""Filter URLs by allow and block rules using a sort-merge range join.

Reversing a host's labels gives it a common prefix with all its subdomains: ``example.net`` becomes
``net.example.``, which covers an interval of the sorted keys. Intervals are nested or disjoint.
URLs and rules are range-partitioned and sorted together, and a single scan of each partition keeps
a stack of the rules whose intervals contain the current key. Neither side is broadcast.

The partition key, ``place``, is a prefix of the sort key, salted with a hash for URLs. This keeps
range boundaries short and spreads a hot host over many partitions, however long its name is.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    lit,
    sequence,
    when,
)

from panelkit.functions.ranges import bucket_index
from panelkit.functions.syntax import sql_literal
from panelkit.models.blocks import count_blocks

ROWS_PER_RANGE = 2**21

_SAMPLES_PER_RANGE = 20
_SORT_KEY_CHARS = 300
_HOST_AND_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"
_LOWER_CASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_REVERSED_HOST_SQL = "array_join(reverse(split(host, '[.]')), '.')"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    range_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased.
    The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``action`` ('allow' or 'block'). A rule matches URLs on its
    host or any subdomain whose path starts with the rule's path. The longest match wins, with ties
    broken by the longer host and then in favour of 'block'. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    A rule with a null path matches every path, and rules without a host or an action are ignored.
    Duplicate rows and null ids are processed normally, and extra columns in either table are
    dropped. URLs may be of any length, and either table may be empty.
    """
    combined_df = _parse_urls(pages).unionByName(
        _rules_to_intervals(rules), allowMissingColumns=True
    )
    boundaries = _sample_range_boundaries(combined_df, range_rows)
    return (
        combined_df.withColumn("range", explode(_ranges(boundaries)))
        .repartitionById(len(boundaries) + 1, "range")
        .select("key", "page_id", "host", "path", "action")
        .sortWithinPartitions("key")
        .mapInArrow(
            _sweep_rules,
            "page_id long, host string, path string, rule string, verdict string",
        )
        .withColumn("verdict", expr(f"coalesce(verdict, {sql_literal(default)})"))
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    extract_sql = f"regexp_extract(make_valid_utf8(coalesce(url, '')), {_HOST_AND_PATH_PATTERN}, {{}})"
    return (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            f"{_LOWER_CASE_SQL.format(extract_sql.format(1))} AS host",
            f"{extract_sql.format(2)} AS path",
        )
        .selectExpr("*", f"{_REVERSED_HOST_SQL} || './' AS key")
        .selectExpr(
            "*", f"left(key, {_SORT_KEY_CHARS}) || hex(hash(page_id, path)) AS place"
        )
    )


def _rules_to_intervals(rules: DataFrame) -> DataFrame:
    """Convert each rule to a partition key interval from ``place`` to ``end_place``.

    '/' sorts immediately after '.', and '~' sorts after any hash appended to a truncated key.
    """
    end_place_sql = f"IF(length(key) > {_SORT_KEY_CHARS}, place || '~', {_REVERSED_HOST_SQL} || '/')"
    invalid_action_sql = "raise_error('A rule must allow or block, not ' || action)"
    return (
        rules.where("host <> '' AND action IS NOT NULL")
        .selectExpr(
            f"{_LOWER_CASE_SQL.format('host')} AS host",
            "coalesce(path, '') AS path",
            f"IF(action IN ('allow', 'block'), action, {invalid_action_sql}) AS action",
        )
        .selectExpr("*", f"{_REVERSED_HOST_SQL} || '.' AS key")
        .selectExpr("*", f"left(key, {_SORT_KEY_CHARS}) AS place")
        .selectExpr("*", f"{end_place_sql} AS end_place")
    )


def _sample_range_boundaries(df: DataFrame, range_rows: int) -> list[str]:
    """Estimate balanced range boundaries from a sample. They do not affect the verdicts."""
    n_rows = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_samples = _SAMPLES_PER_RANGE * max(count_blocks(n_rows, range_rows), parallelism)
    sample_df = df.sample(n_samples / max(n_rows, n_samples), seed=0).select("place")
    sampled_keys = sorted(key for (key,) in sample_df.collect())
    return sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _ranges(boundaries: list[str]) -> Column:
    """Return the ids of all ranges a rule's interval overlaps, or the single range id of a URL."""
    boundaries_col = from_json(lit(json.dumps(boundaries)), "array<string>")
    first, last = (
        bucket_index(col(name), boundaries_col, len(boundaries))
        for name in ("place", "end_place")
    )
    return when(col("end_place").isNull(), array(first)).otherwise(
        sequence(first, last)
    )


@dataclass
class _HostRules:
    """A stack entry holding one host's actions by path prefix and the distinct prefix lengths."""

    key: str
    host: str
    actions: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)


def _sweep_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack: list[_HostRules] = []
    for batch in batches:
        matched_rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "action")
        )
        for key, host, path, action in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if action is None:
                rule, verdict = _find_longest_matching_rule(stack, path)
                matched_rules.append(rule)
                verdicts.append(verdict)
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host))
            if stack[-1].actions.get(path) != "block":
                stack[-1].actions[path] = action
            stack[-1].lengths.add(len(path))
        urls = batch.filter(batch["action"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls = urls.append_column("rule", pa.array(matched_rules, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))


def _find_longest_matching_rule(
    stack: list[_HostRules], path: str
) -> tuple[str | None, str | None]:
    matches = [
        (len(entry.host) + n, -n, entry.host + path[:n], entry.actions[path[:n]])
        for entry in stack
        for n in entry.lengths
        if n <= len(path) and path[:n] in entry.actions
    ]
    return max(matches)[2:] if matches else (None, None)
