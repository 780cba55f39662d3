"""Tests for URL filtering. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import col

from funnelmart.llm.queries import URL_RULES, read_corpus_table
from funnelmart.llm.url_examples import label_by_terms, build_weakly_labelled_examples
from funnelmart.llm.url_filter import (
    Rule,
    classify_urls,
    lexical_features,
    train_url_model,
    url_host,
    url_path,
    validate_url_model,
)
from tests.support import collect_by_key, make_df, collect_sorted_rows


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        name = "".join(rng.choices("abcdefghij", k=rng.randint(4, 9)))
        kind = rng.choice(["plain", "plain", "plain", "numbered", "suffix"])
        host = {
            "plain": f"{name}.example.{rng.choice(['com', 'org'])}",
            "numbered": f"{name}{rng.randrange(10**4, 10**6)}.example.com",
            "suffix": f"{name}.example.zzz",
        }[kind]
        yield f"https://{host}/{rng.randrange(1000)}", int(kind != "plain")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1, 1500),
        (None, 1),
        ("https://unsure.example.com/", None),
    ]
    return train_url_model(
        make_df(spark, "url string, blocked int", rows), max_examples=1000
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    cases = {
        "https://WWW.Example.NET/en/A?x=/y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "http://example.net/en": ("example.net", "/en", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "http://net/#/en/": ("net", "/", "net/"),
        "http://a.net?/": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "http://example.com/de/x": ("example.com", "/de/x", "example.com/de/"),
        "http://example.com/DE/x": ("example.com", "/DE/x", None),
        "x://É.org/fr/://b.net/": ("É.org", "/fr/://b.net/", "org/fr/"),
        "file:///tmp/a\nb": ("", "/tmp/a\nb", None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = make_df(spark, "url string", [(url,) for url in cases])
    results = collect_by_key(classify_urls(pages, model, URL_RULES), "url")
    assert {
        url: (row["host"], row["path"], row["rule"]) for url, row in results.items()
    } == cases
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    for row in results.values():
        model_verdict = "block" if row["block_score"] > 0.5 else "allow"
        assert row["verdict"] == verdicts.get(row["rule"], model_verdict)


def test_block_takes_precedence_for_equal_length_rules(spark, model):
    pages = make_df(spark, "url string", [("http://a.org/",)])
    rules = [Rule("allow", "a.org"), Rule("block", "a.org")]
    assert collect_sorted_rows(classify_urls(pages, model, rules), "verdict") == [
        ("block",)
    ]


def test_lexical_features_match_hand_computed_values(spark):
    text, url = "http://a-1.b.org/x/y.html?p=1&q#z", col("url")
    features = lexical_features(url, url_host(url), url_path(url))
    actual = collect_by_key(
        make_df(spark, "url string", [(text,), (None,)]).withColumns(features), "url"
    )
    char_probs = [text.count(character) / 33 for character in set(text)]
    assert [actual[text][name] for name in features] == pytest.approx(
        [
            33,
            9,
            9,
            5,
            2,
            2,
            1,
            2 / 33,
            1 / 9,
            -sum(prob * math.log2(prob) for prob in char_probs),
        ]
        + [math.log2(9) - 2 / 9, 2, 3, 4]
    )
    assert not any(actual[None].values())


def test_classifies_held_out_urls_by_lexical_features_and_suffix(spark, model):
    holdout_df = make_df(
        spark, "url string, blocked int", generate_labelled_urls(2, 500)
    )
    predictions = collect_sorted_rows(
        classify_urls(holdout_df, model), "blocked", "verdict"
    )
    assert (
        sum((verdict == "block") == blocked for blocked, verdict in predictions) >= 495
    )


def test_weak_labels_require_whole_word_match_in_host(spark):
    urls = ["http://Free-Bets.example.org/", "http://roads.example.org/casino", None]
    labelled = collect_by_key(
        label_by_terms(make_df(spark, "url string", zip(urls))), "url"
    )
    assert [labelled[url]["blocked"] for url in urls] == [1, 0, 0]


@pytest.fixture(scope="module")
def starters(spark, sample_dir):
    return build_weakly_labelled_examples(read_corpus_table(spark, sample_dir, "pages"))


def test_blocks_keywords_and_generated_hostnames_but_allows_hyphens(spark, starters):
    verdicts = {
        "city-library.example.org": "allow",
        "www.old-town-bakery.example.com": "allow",
        "roads.example.org": "allow",
        "radio4.example.com": "allow",
        "casino.example.com": "block",
        "porn.example.org": "block",
        "www.lucky-poker.example.org": "block",
        "8f3a91c07be45d12.example.com": "block",
    }
    pages = make_df(
        spark, "url string", [(f"https://{host}/en/1",) for host in verdicts]
    )
    predictions = classify_urls(pages, train_url_model(starters))
    assert dict(collect_sorted_rows(predictions, "host", "verdict")) == verdicts


def test_predictions_match_labels_on_held_out_sites(starters):
    confusion_matrix = collect_sorted_rows(validate_url_model(starters, site="site"))
    for label, expected_verdict in enumerate(["allow", "block"]):
        counts = {
            verdict: n
            for true_label, verdict, n in confusion_matrix
            if true_label == label
        }
        assert counts[expected_verdict] >= 0.99 * sum(counts.values()) > 100
