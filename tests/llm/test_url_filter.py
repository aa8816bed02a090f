"""Tests for URL parsing, rule precedence and the gradient-boosted trees. All URLs are synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import boosting, url_filter
from lapsewatch.llm.boosting import BoostingSettings
from lapsewatch.llm.queries import URL_RULES, classify_urls
from lapsewatch.llm.url_filter import UrlRule
from lapsewatch.session import create_local_df
from tests.llm.samples import CONFLICTING_COLUMNS, collect_by_id

CASES = [
    (
        "https://Www.EXAMPLE.org/es/1?q=/x",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/1", "example.org", "/en/1", "example.org/en/1", "block"),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("x://com/de/#a?b", "com", "/de/", "com/de/", "block"),
    ("://a.com/fr/\nhttp://b.org/", "a.com", "/fr/\nhttp://b.org/", "com/fr/", "allow"),
    ("http://example.org", "example.org", "", None, None),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
    ("http://ÄB.telecom/de/", "Äb.telecom", "/de/", None, None),
    ("http://a.net/" + "9" * 50_000, "a.net", "/" + "9" * 50_000, None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_pages_df(spark, urls):
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    return create_local_df(spark, rows, "page_id long, url string").selectExpr(
        "*", *(f"1 AS `{c}`" for c in CONFLICTING_COLUMNS)
    )


def parse_reference_url_parts(url: str | None) -> tuple[str, str, str]:
    host_and_path, _, query = (
        (url or "").partition("://")[2].partition("#")[0].partition("?")
    )
    host, slash, path = host_and_path.partition("/")
    return re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path, query


def find_reference_rule(url: str | None) -> UrlRule | None:
    host, path, _ = parse_reference_url_parts(url)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return max(matching_rules, key=lambda rule: len(str(rule)), default=None)


def extract_reference_suffixes(url: str | None) -> dict[str, str]:
    host, path, _ = parse_reference_url_parts(url)
    filename = path.rpartition("/")[2]
    host_labels = host.split(".")
    file_suffix = filename.rpartition(".")[2] if "." in filename else ""
    return {
        "top_domain": host_labels[-1],
        "domain": ".".join(host_labels[-2:]),
        "file_suffix": file_suffix,
    }


def assign_fold(url: str) -> int:
    return zlib.crc32(url.encode()) % 5


def compute_reference_features(
    url: str | None, examples: list[tuple[int, dict, bool]], prior: float
) -> dict[str, int]:
    """Compute binned URL features, target-encoding suffixes out of fold from (fold, suffixes, blocked) examples."""
    (host, path, query), url = parse_reference_url_parts(url), url or ""
    counts = {
        "url_length": len(url),
        "host_length": len(host),
        "path_length": len(path),
    }
    counts |= {
        "host_depth": len(re.findall("[^.]+", host)),
        "path_depth": len(re.findall("[^/]+", path)),
    }
    counts |= {
        "host_hyphens": host.count("-"),
        "parameters": len(re.findall("[^&;]+", query)),
    }
    features = {name: int(4 * math.log2(1 + count)) for name, count in counts.items()}
    for name, part in (("digit_ratio", url), ("host_digit_ratio", host)):
        features[name] = 32 * len(re.findall("[0-9]", part)) // max(len(part), 1)
    features["entropy"] = int(
        -8 * sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
    )
    block_rates = {}
    for name, suffix in extract_reference_suffixes(url).items():
        labels = [
            blocked
            for fold, suffixes, blocked in examples
            if suffixes[name] == suffix and fold != assign_fold(url)
        ]
        block_rates[name] = (
            sum(labels)
            + 10 * (block_rates["top_domain"] if name == "domain" else prior)
        ) / (len(labels) + 10)
    return features | {name: int(32 * rate) for name, rate in block_rates.items()}


def compute_reference_probability(
    model: boosting.BoostedTrees, features: dict[str, int]
) -> float:
    margin = model.prior
    for tree in model.trees:
        node = 1
        while node in tree.splits:
            node = 2 * node + (features[tree.splits[node][0]] > tree.splits[node][1])
        margin += tree.outputs[node]
    return 1 / (1 + math.exp(-margin))


def test_rules_features_and_trees_match_python_reference(
    spark, small_dir, tmp_path, monkeypatch
):
    urls = pq.read_table(f"{small_dir}/pages.parquet")["url"].to_pylist() + [
        case[0] for case in CASES
    ]
    urls += [
        f"http://a-{n}.b.com/{'de' if n % 3 else 'fr'}/{n}.{'exe' if n % 3 else 'txt'}?a;b&&c"
        for n in range(40)
    ]
    make_pages_df(spark, urls).write.parquet(f"{tmp_path}/pages.parquet")
    fit_calls, original_fit = [], boosting.fit
    monkeypatch.setattr(
        boosting,
        "fit",
        lambda df, *args: fit_calls.append((df, original_fit(df, *args)))
        or fit_calls[0][1],
    )
    classified_rows = classify_urls(spark, str(tmp_path)).collect()
    ((train_df, model),) = fit_calls

    labelled_urls = [
        (url, find_reference_rule(url).verdict == "block")
        for url in urls
        if find_reference_rule(url)
    ]
    prior = (sum(blocked for _, blocked in labelled_urls) + 0.5) / (
        len(labelled_urls) + 1
    )
    examples = [
        (assign_fold(url), extract_reference_suffixes(url), blocked)
        for url, blocked in labelled_urls
    ]
    assert len(classified_rows) == len(urls) and model.trees
    for row in classified_rows:
        url = urls[row.page_id]
        rule = find_reference_rule(url)
        probability = compute_reference_probability(
            model, compute_reference_features(url, examples, prior)
        )
        assert (row.host, row.path, row.rule) == (
            *parse_reference_url_parts(url)[:2],
            rule and str(rule),
        )
        assert row.block_probability == pytest.approx(probability)
        assert row.verdict == (
            rule.verdict if rule else "block" if probability > 0.5 else "allow"
        )
    for row in train_df.collect():
        assert (
            row.asDict().items()
            >= compute_reference_features(row.url, examples, prior).items()
        )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, no_broadcasts):
    pages_df = make_pages_df(spark, [case[0] for case in CASES])
    model = url_filter.fit(
        url_filter.label_by_rules(pages_df, URL_RULES), BoostingSettings(trees=1)
    )
    classified_rows = url_filter.judge(
        pages_df.union(pages_df), URL_RULES, model
    ).collect()
    assert len(classified_rows) == 2 * len(CASES)
    for row in classified_rows:
        _, host, path, rule, verdict = CASES[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (
            verdict or ("block" if row.block_probability > 0.5 else "allow")
        )


def test_allows_urls_without_training_data_and_block_rule_wins_ties(spark):
    model = url_filter.fit(url_filter.label_by_rules(make_pages_df(spark, []), []))
    assert url_filter.judge(make_pages_df(spark, []), [], model).isEmpty()
    tied_rules = [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/xy")]
    classified_df = url_filter.judge(
        make_pages_df(spark, ["http://a.org/xyz", "http://a.net/"]), tied_rules, model
    )
    assert collect_by_id(
        classified_df, "verdict", "block_probability", key="page_id"
    ) == {0: ("block", 0.5), 1: ("allow", 0.5)}
    with pytest.raises(ValueError):
        UrlRule("deny", "org")


def test_classifies_held_out_urls_by_lexical_and_suffix_features(spark):
    rng = random.Random(0)

    def generate_labelled_url():
        kind = rng.randrange(6)
        name = rng.choice(["news", "garden", "library", "recipes"]) + rng.choice(
            "abcdefg"
        )
        if kind == 0:
            return f"http://{rng.randrange(16**14):x}.com/{name}", True
        if kind == 1:
            return (
                f"https://{name}.com/go?{'&'.join(f'{key}=x' for key in 'abcde'[: rng.randint(4, 5)])}",
                True,
            )
        return (
            f"https://{name}.{'win' if kind == 2 else rng.choice(['com', 'org'])}/{name}?page=2",
            kind == 2,
        )

    urls, labels = zip(*(generate_labelled_url() for _ in range(1500)))
    examples = [
        {"url": url, "blocked": label} for url, label in zip(urls[500:], labels[500:])
    ] + [{"url": "x"}]
    model = url_filter.fit(
        create_local_df(spark, examples, "url string, blocked boolean"),
        BoostingSettings(trees=4),
    )
    verdicts = collect_by_id(
        url_filter.judge(make_pages_df(spark, urls[:500]), [], model),
        "verdict",
        key="page_id",
    )
    assert (
        sum((verdicts[page_id] == "block") == labels[page_id] for page_id in range(500))
        >= 490
    )


def test_trees_take_newton_steps_regardless_of_partitioning(spark):
    train_df = spark.range(100).selectExpr(
        "int(id % 10) AS a", "int(id % 3) AS b", "id % 10 > 4 AS label"
    )
    settings = BoostingSettings(trees=2, depth=1, learning_rate=1)
    model = boosting.fit(train_df, ["a", "b"], "label", settings)
    assert (model.prior, model.trees[0].splits) == (0, {1: ("a", 4)})
    assert model.trees[0].outputs == pytest.approx({2: -25 / 13.5, 3: 25 / 13.5})
    assert boosting.fit(train_df.repartition(7), ["a", "b"], "label", settings) == model
