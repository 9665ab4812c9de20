"""Test the range join against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from panelkit.expected import expected_sql
from panelkit.llm.queries import url_verdicts
from panelkit.llm.url_filter import apply_url_rules
from tests.support import assert_same_table, sort_nulls_first, rows, run_sql

PAGES = "page_id long, url string"
RULES = "host string, path string, action string"
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "a.b/x",
        "://",
        "x://a",
        "x://A.B?q=/x",
        "x://a.b#/x",
        "x://a.b./",
        "x://a.b:80/",
    ],
    *["x://é.a/x?u=y://b/", "x://.a/\n", "x://" + "a." * 3000 + "b/" + "x" * 50_000],
]


def expected_row(page_id, url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.lower()
    matching_rules = [
        (len(h + p), len(h), action, h + p)
        for h, p, action in ((h.lower(), p or "", a) for h, p, a in rules if h and a)
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


def test_applies_longest_matching_rule_across_ranges(table):
    rng = random.Random(9)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "B"], k=rng.randint(1, 3)))
        return host, rng.choice(["", "/", "/x", "/x/", "/x/y", "/X"])

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("ab.b", None, "block"),
        ("a", "/x", None),
    ]
    pages = [
        *enumerate(
            [
                *EDGE_CASE_URLS,
                *("http://" + "".join(generate_host_and_path()) for _ in range(400)),
            ]
        )
    ]
    pages += [pages[-1], (None, "http://a/x")]
    name_collision_df = table(PAGES, *pages).selectExpr(
        "*", "1 AS host", "2 AS key", "3 AS action"
    )
    verdicts_df = apply_url_rules(
        name_collision_df, table(RULES, *rules).withColumn("key", lit(1)), range_rows=50
    )
    assert rows(verdicts_df) == sort_nulls_first(
        expected_row(*page, rules) for page in pages
    )


@pytest.mark.parametrize(
    "domain", ["example", *("é" * n + ".a" for n in (296, 297, 298, 900))]
)
def test_skewed_host_is_split_across_partitions(spark, table, domain):
    pages_df = spark.range(4000).selectExpr(
        "id AS page_id", f"'http://www.busy.{domain}/' AS url"
    )
    rules_df = table(RULES, (domain, "/", "block"), (f"idle.{domain}", "/", "allow"))
    verdicts_df = apply_url_rules(pages_df, rules_df, range_rows=500)
    partition_counts = rows(
        verdicts_df.groupBy("verdict", spark_partition_id()).count()
    )
    assert all(verdict == "block" and n < 1200 for verdict, _, n in partition_counts)


def test_empty_tables_and_unknown_actions(table):
    page_df = table(PAGES, (1, "x://a/"))
    assert rows(apply_url_rules(table(PAGES), table(RULES))) == []
    assert rows(apply_url_rules(page_df, table(RULES), "block")) == [
        (1, "a", "/", None, "block")
    ]
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(page_df, table(RULES, ("a", "/", "deny"))).collect()


def test_plan_has_single_python_operator(spark, data_dir, capsys):
    url_verdicts(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("MapInArrow") == 1
        and "EvalPython" not in plan
        and "from_json" not in plan
    )


def test_sample_page_verdicts_match_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, expected_sql("url_verdicts"))
    assert_same_table(url_verdicts(spark, data_dir).toArrow(), expected)
