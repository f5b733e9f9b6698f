import random

import pyarrow as pa

from holdfast.llm.bloom_cascade import build_cascade
from holdfast.llm.queries import URL_RULES
from holdfast.llm.url_filter import classify_urls
from holdfast.runtime import local_table
from tests.llm.corpus import sorted_rows, with_conflicting_columns


def run_url_filter(spark, rows, rules=URL_RULES, **options):
    records = ({"page_id": page_id, "url": url} for page_id, url in rows)
    pages_df = local_table(spark, records, "page_id bigint, url string")
    pages_df = with_conflicting_columns(
        pages_df, "host", "path", "keys", "rule", "verdict"
    )
    rules = local_table(spark, rules, "verdict string, host string, path string")
    return classify_urls(pages_df, rules, **options)


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(100_000).selectExpr("concat('key', id % 50000) AS key")
    cascade = build_cascade(universe_df.filter("endswith(key, '07')"), universe_df)
    keys = [f"key{i}" for i in range(50_000)]
    assert cascade.contains(pa.array(keys)).tolist() == [
        key.endswith("07") for key in keys
    ]
    assert (
        len(cascade.levels) > 2
        and sum(level.n_bits for level in cascade.levels) < 20 * 500
    )


def test_edge_case_urls_are_parsed_and_classified_without_join(spark):
    long_path = "/en/" + "x/" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?q=/": ("a.net", "", None, "allow"),
        "HTTP://NET/": ("net", "/", "net/", "block"),
        "x://É.Example.NET/en/a?b#c": (
            "É.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net/en#/": ("example.net", "/en", "net/", "block"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "a://b.org/fr/\nc://d.net/": ("b.org", "/fr/\nc://d.net/", "org/fr/", "allow"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    }
    rows = [*enumerate(cases), (None, "HTTP://NET/"), (5, "HTTP://NET/")]
    classified_df = run_url_filter(spark, rows)
    assert sorted_rows(classified_df.collect()) == sorted_rows(
        (i, *cases[url]) for i, url in rows
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_verdicts_match_brute_force_with_many_conflicting_rules(spark):
    rng = random.Random(0)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(min_labels, 4)))
        return host, "".join(
            f"/{segment}" for segment in rng.choices("xyz", k=rng.randint(0, 3))
        )

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[1] + r[2]), len(r[1]), r[0]),
            default=None,
        )
        return (
            (best_rule[1] + best_rule[2], best_rule[0])
            if best_rule
            else (None, "block")
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(400)
    ]
    url_parts = [generate_host_and_path(1) for _ in range(3_000)]
    invalid_rules = [("allow", None, "/"), ("allow", "", ""), ("allow", "a", ".b")]
    rule_records = (
        dict(zip(["verdict", "host", "path"], rule))
        for rule in [*rules, *invalid_rules]
    )
    classified_df = run_url_filter(
        spark,
        enumerate(f"http://{h}{p}" for h, p in url_parts),
        rule_records,
        default="block",
    )
    expected = (
        (i, *parts, *get_expected_verdict(*parts)) for i, parts in enumerate(url_parts)
    )
    assert sorted_rows(classified_df.collect()) == sorted_rows(expected)


def test_handles_empty_page_and_rule_tables(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert run_url_filter(spark, [(1, "a://b/c")], []).collect() == [
        (1, "b", "/c", None, "allow")
    ]
