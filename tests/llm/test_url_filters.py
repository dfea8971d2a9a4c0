import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from foldwise.llm import queries
from foldwise.llm.url_filters import MiningConfig, classify_urls, mine_rules
from foldwise.runtime import create_small_df
from tests.llm.corpora import sort_nulls_first, collect_sorted_tuples

# All URLs here are synthetic.
EXAMPLES = "url string, verdict string"
PAGES = "page_id bigint, url string"


def generate_labelled_urls(seed, count):
    """Yield (url, verdict) pairs that block casino hosts except on news paths, with 5% label noise."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["casino", "shop", "wiki"])
        section = rng.choice(["play", "news", "help"])
        is_blocked = (host == "casino" and section != "news") != (rng.random() < 0.05)
        url = f"https://{host}.{rng.choice(['org', 'io'])}/{section}/{seed}x{i}{rng.choice(['', '?ref'])}"
        yield url, "block" if is_blocked else "allow"


def tokenize_url(url):
    parts = zip(
        ("host", "path", "query"), re.search(r"://([^/]*)([^?]*)(.*)", url).groups()
    )
    return sorted(
        f"{name}:{word}" for name, part in parts for word in re.findall(r"\w+", part)
    )


def subsets(tokens):
    return [
        subset
        for size in range(1, len(tokens) + 1)
        for subset in combinations(tokens, size)
    ]


def test_rules_and_verdicts_match_brute_force(spark, large_corpus):
    examples = list(generate_labelled_urls(0, 400))
    support = Counter(
        (subset, verdict)
        for url, verdict in examples
        for subset in subsets(tokenize_url(url))
    )
    confident_rules = {
        subset: (
            count / (support[subset, "allow"] + support[subset, "block"]),
            -len(subset),
            verdict,
            subset,
            count,
        )
        for (subset, verdict), count in support.items()
        if count >= 10
        and count / (support[subset, "allow"] + support[subset, "block"]) >= 0.8
    }

    def find_best_rule(tokens):
        return max(
            (
                confident_rules[subset]
                for subset in subsets(tokens)
                if subset in confident_rules
            ),
            default=None,
        )

    rules = mine_rules(
        create_small_df(
            spark,
            [*examples, *examples[:5] * 50, (None, "block"), ("a://b", None)],
            EXAMPLES,
        )
    )
    non_redundant_rules = [
        rule
        for subset, rule in confident_rules.items()
        if find_best_rule(subset) == rule
    ]
    assert collect_sorted_tuples(
        rules, "tokens", "verdict", "confidence", "support"
    ) == sort_nulls_first(
        (list(subset), verdict, confidence, count)
        for confidence, _, verdict, subset, count in non_redundant_rules
    )

    urls = [url for url, _ in generate_labelled_urls(1, 100)] + [
        "http://unseen.example/"
    ]
    best_rules = [find_best_rule(tokenize_url(url)) for url in urls]
    expected = [
        (i, rule[2], " ".join(rule[3])) if rule else (i, "allow", None)
        for i, rule in enumerate(best_rules)
    ]
    classified_df = classify_urls(create_small_df(spark, enumerate(urls), PAGES), rules)
    assert (
        collect_sorted_tuples(classified_df, "page_id", "verdict", "mined_rule")
        == expected
    )
    assert [row[1] == "block" for row in expected] == [
        "casino" in url and "news" not in url for url in urls
    ]


def test_listed_rules_and_edge_case_urls(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.COM/en/a?b/#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("x://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://example.com?/en/", "example.com", "", None, "allow"),
        ("://net/fr/\nx://y", "net", "/fr/\nx://y", "net/fr/", "block"),
        ("x://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        (
            "x://a.net/es/" + "b/" * 20_000,
            "a.net",
            "/es/" + "b/" * 20_000,
            "net/es/",
            "block",
        ),
    ]
    rows = [*enumerate(cases), (3, cases[3]), (None, cases[3])]
    pages = create_small_df(
        spark, [(page_id, case[0]) for page_id, case in rows], PAGES
    )
    conflicting_df = pages.withColumns(
        {name: F.lit(1) for name in ("host", "key", "tokens", "verdict", "best")}
    )
    classified_df = classify_urls(
        conflicting_df,
        mine_rules(create_small_df(spark, [], EXAMPLES)),
        queries.LISTED_URLS,
    )
    assert collect_sorted_tuples(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == sort_nulls_first((page_id, *case[1:]) for page_id, case in rows)


def test_mines_long_template_without_enumerating_all_subsets(spark):
    template = "x://spam.io/" + "/".join(f"part{i}" for i in range(60))
    rules = mine_rules(
        create_small_df(
            spark, [(f"{template}/{i}", "block") for i in range(20)], EXAMPLES
        ),
        MiningConfig(0.9),
    )
    pages = create_small_df(spark, [(1, "x://other.org/part59")], PAGES)
    assert rules.count() == 62 and collect_sorted_tuples(
        classify_urls(pages, rules), "verdict"
    ) == [("block",)]
    assert (
        collect_sorted_tuples(classify_urls(pages.filter("page_id = 0"), rules)) == []
    )


def test_rules_for_long_urls_match_brute_force(spark):
    """The block rule pairs a rare host with a common language token, with twelve mid-frequency tokens ranked between them."""
    filler = "/".join(f"p{i}" for i in range(12))
    url_groups = [
        (f"casino/en/{filler}", "block", 12),
        (f"casino/de/{filler}", "allow", 11),
        (f"wiki/en/{filler}", "allow", 14),
        (f"wiki/de/{filler}", "block", 10),
        (f"shop/en/{filler}", "allow", 9),
        ("shop/en", "block", 13),
        *(
            (f"news/en/p{i}", verdict, 3)
            for i in range(10)
            for verdict in ("allow", "block")
        ),
    ]
    labelled_prefixes = [
        (prefix, verdict) for prefix, verdict, count in url_groups for _ in range(count)
    ]
    support = Counter()
    for prefix, verdict, count in url_groups:
        support.update(
            {
                (subset, verdict): count
                for subset in subsets(tokenize_url(f"x://{prefix}"))
            }
        )
    expected = []
    for (subset, verdict), count in sorted(
        support.items(), key=lambda entry: len(entry[0][0])
    ):
        confidence = count / (support[subset, "allow"] + support[subset, "block"])
        if count >= 10 and confidence >= 0.8:
            if not any(
                rule[2] >= confidence and set(rule[0]) < set(subset)
                for rule in expected
            ):
                expected.append((list(subset), verdict, confidence, count))

    examples = [
        (f"x://{prefix}/{i}", verdict)
        for i, (prefix, verdict) in enumerate(labelled_prefixes)
    ]
    actual = collect_sorted_tuples(
        mine_rules(create_small_df(spark, examples, EXAMPLES)),
        "tokens",
        "verdict",
        "confidence",
        "support",
    )
    assert (["host:casino", "path:en"], "block", 1.0, 12) in actual
    assert ["host:shop", "path:en"] not in [tokens for tokens, *_ in actual]
    assert actual == sort_nulls_first(expected)


def test_long_template_with_mixed_verdicts_yields_one_rule_per_token(spark):
    template = "/".join(f"part{i}" for i in range(60))
    url_groups = [
        (f"casino/{template}", "block"),
        ("casino", "allow"),
        (f"wiki/{template}", "allow"),
    ]
    examples = [
        (f"x://{prefix}/{i}", verdict)
        for prefix, verdict in url_groups
        for i in range(10)
    ]
    expected = [
        (["host:wiki"], "allow"),
        *((["host:casino", f"path:part{i}"], "block") for i in range(60)),
    ]
    assert collect_sorted_tuples(
        mine_rules(create_small_df(spark, examples, EXAMPLES)), "tokens", "verdict"
    ) == sort_nulls_first(expected)


def test_query_classifies_every_page(spark, sample_dir):
    classified_rows = collect_sorted_tuples(
        queries.url_verdicts(spark, sample_dir), "page_id", "verdict"
    )
    assert [row[:1] for row in classified_rows] == collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id"
    )
    assert {verdict for _, verdict in classified_rows} == {"allow", "block"}
