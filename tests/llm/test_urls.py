"""Test URL rules and the trained URL classifier. All URLs are synthetic."""

import random

from cartilha.llm.queries import URL_RULES, url_verdicts
from cartilha.llm.urls import apply_rules, classify_urls, train_url_model
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "url string, verdict string"
EXPECTED_PARSED_URLS = {
    "http://A.Example.ORG/es/x?q=/1#f": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, None),
    "x://com/de/\n://b.org/": ("com", "/de/\n://b.org/", "com/de/", "block"),
    "http://É.com:80/fr/": ("É.com:80", "/fr/", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_labelled_urls(rng, count):
    def make_example():
        verdict = rng.choice(["allow", "block"])
        topics = ["casino", "pills"] if verdict == "block" else ["school", "library"]
        parts = [
            f"{rng.choice(topics)}{rng.randrange(999)}",
            f"{rng.randrange(10**6):x}",
        ]
        rng.shuffle(parts)
        return "https://{}.test/{}".format(*parts), verdict

    return [make_example() for _ in range(count)]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    result = apply_rules(make_pages(spark, EXPECTED_PARSED_URLS), URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result
    } == EXPECTED_PARSED_URLS


def test_model_classifies_held_out_urls_by_host_and_path(spark):
    rng = random.Random(5)
    examples = [
        *make_labelled_urls(rng, 200),
        (None, "block"),
        ("https://a.test/", None),
    ]
    model = train_url_model(spark.createDataFrame(examples, LABELLED_SCHEMA))
    held_out = dict(make_labelled_urls(rng, 200))
    result = classify_urls(make_pages(spark, held_out), model).collect()
    assert sum(row.verdict == held_out[row.url] for row in result) >= 0.95 * len(
        held_out
    )


def test_handles_edge_case_urls_and_empty_inputs(spark):
    model = train_url_model(spark.createDataFrame([], LABELLED_SCHEMA))
    urls = [None, "", "http://a.net/" + "long/" * 20_000, *2 * ["http://a.com/de/"]]
    pages = with_conflicting_columns(make_pages(spark, urls), "host", "verdict", "rule")
    result = collect_by_id(classify_urls(pages, model, URL_RULES), "page_id")
    assert [result[page_id].verdict for page_id in range(5)] == 3 * ["allow"] + 2 * [
        "block"
    ]
    assert {(row.block_probability, row.extra) for row in result.values()} == {
        (0.5, "mine")
    }
    assert classify_urls(make_pages(spark, []), model).collect() == []


def test_query_classifies_all_generated_pages_without_python_udfs(spark, generated):
    verdicts = url_verdicts(spark, generated)
    assert_no_python_udfs(verdicts)
    result = collect_by_id(verdicts, "page_id")
    assert len(result) == spark.read.parquet(str(generated / "pages.parquet")).count()
    assert {row.verdict for row in result.values()} == {"allow", "block"}
