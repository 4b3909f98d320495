"""Test URL rules on hand-written cases and the model on unseen URLs. All URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyguard.llm.queries import URL_RULES
from tallyguard.llm.url_filter import classify_urls, train_url_model
from tests.llm.corpus import labelled_urls, table


def judged(spark, urls, model, rules=()):
    pages_df = table(spark, [(url,) for url in urls], url=pa.string())
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(("host", "path", "rule", "verdict"), lit(7))
    )
    return classify_urls(conflicting_df, model, rules).collect()


def labelled(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(labelled(spark, labelled_urls()))


def test_longest_matching_rule_takes_precedence(spark, model):
    expected = {
        "http://M.Example.ORG/es/1?x=/de/": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/10#top": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://casino.example.org/en/2": (
            "casino.example.org",
            "/en/2",
            "org/",
            "allow",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://Ä.example.com/DE/\n": ("Ä.example.com", "/DE/\n", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(spark, [*expected, *expected], model, URL_RULES)
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == 2 * list(
        expected.values()
    )


def test_model_classifies_unseen_urls_by_their_words(spark, model):
    blocked_urls = [
        "bestcasinoslots.test/",
        "xxx-porn.invalid/new",
        "viagra-pills.test/de/7",
    ]
    allowed_urls = ["village-choir.test/dates", "tide-tables.example.net/en/4"]
    allowed_urls += ["a.test/" + "wiki/" * 20_000]
    rows = judged(
        spark, [f"https://{url}" for url in blocked_urls + allowed_urls], model
    )
    assert [row.verdict for row in rows] == ["block"] * 3 + ["allow"] * 3


def test_model_trained_on_capped_sample_predicts_held_out_labels(spark):
    rows = labelled_urls()
    held_out = rows[::4]
    model = train_url_model(
        labelled(spark, set(rows) - set(held_out)), max_examples=100
    )
    predictions = classify_urls(labelled(spark, held_out), model).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in predictions
    ) >= 0.95 * len(held_out)


def test_model_falls_back_to_prior_without_valid_labels(spark):
    rows = [(None, 1), ("http://a.test/", None)]
    model = train_url_model(labelled(spark, rows), prior=0.2)
    (row,) = judged(spark, ["http://casino.test/"], model)
    assert row.block_probability == pytest.approx(0.2)
