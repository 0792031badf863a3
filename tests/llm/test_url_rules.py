import random

import pytest

from evenkeel.llm import queries, queries_sql
from evenkeel.llm.url_rules import apply_url_rules
from evenkeel.operators import skew
from evenkeel.runtime import create_small_df
from tests.helpers import assert_same_table, run_sql
from tests.llm.corpora import with_conflicting_columns


def collect_url_verdicts(spark, pages, rules=queries.URL_RULES, **options):
    pages = with_conflicting_columns(
        create_small_df(spark, pages, "page_id bigint, url string")
    ).selectExpr("*", "1 AS host")
    rules = create_small_df(spark, rules, "host string, path string, verdict string")
    return [
        tuple(row[1:])
        for row in apply_url_rules(pages, rules, **options).orderBy("page_id").collect()
    ]


def test_url_verdicts_match_reference_sql(spark, data_dir):
    assert_same_table(
        queries.url_verdicts(spark, data_dir).toArrow(),
        run_sql(queries_sql.URL_VERDICTS, data_dir),
    )


def test_handles_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://Ä.EXAMPLE.com/en/?a=/b#c": (
            "Ä.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/1": (
            "a.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net?u=http://net/es/": ("net", "", None, "allow"),
        "x://net/es/"
        + "a/" * 50_000: ("net", "/es/" + "a/" * 50_000, "net/es/", "block"),
    }
    assert collect_url_verdicts(spark, 2 * list(enumerate(cases))) == list(
        cases.values()
    )


def test_handles_edge_case_rules_and_empty_tables(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "allow"),
        ("a.or", "g/x", "allow"),
    ]
    pages = [(None, "http://a.org/x")]
    assert collect_url_verdicts(spark, pages, [*rules, ("a.org", "/x", None)]) == [
        ("a.org", "/x", "a.org", "block")
    ]
    assert collect_url_verdicts(spark, pages, [], default="block") == [
        ("a.org", "/x", None, "block")
    ]
    assert collect_url_verdicts(spark, []) == []


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_resolves_hash_prefix_collisions(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [generate_host_and_path() for _ in range(40)]
    expected = []
    for host, path in urls:
        matching_rules = [
            (h, p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        candidates = [(len(h + p), len(h), h + p, v) for h, p, v in matching_rules]
        expected.append(
            (host, path, *max(candidates, default=(0, 0, None, "allow"))[2:])
        )
    assert (
        collect_url_verdicts(
            spark,
            [(n, f"x://{h}{p}") for n, (h, p) in enumerate(urls)],
            rules,
            prefix_bytes=1,
        )
        == expected
    )
