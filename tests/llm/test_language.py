"""Tests for each language identification signal. All pages and URLs are synthetic."""

import random
from collections import Counter

import pytest

from flowsieve.llm.language import identify_languages
from flowsieve.llm.language_model import TrigramModel
from tests.llm.corpora import (
    PAGES_SCHEMA,
    SYLLABLES,
    collect_by_key,
    generate_sentences,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    rows = [
        (generate_sentences(rng, 80, lang), lang)
        for lang in SYLLABLES
        for _ in range(100)
    ]
    examples = spark.createDataFrame(
        [*rows, (None, "en"), ("text", None)], EXAMPLES_SCHEMA
    )
    return TrigramModel.fit(with_conflicting_columns(examples), examples=50)


def make_html_page(text, declared_lang=None):
    return f"<html{f' lang={declared_lang!r}' if declared_lang else ''}><body><p>{text}</p></body></html>"


def make_site_pages(url, lang, count, declared_lang=None):
    rng = random.Random(url)
    return [
        (url, make_html_page(generate_sentences(rng, 30, lang), declared_lang))
        for _ in range(count)
    ]


def predict_page_languages(spark, model, pages):
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    predictions = collect_by_key(identify_languages(pages_df, model), "page_id")
    return [predictions[page_id] for page_id in range(len(pages))]


def test_fit_ignores_duplicate_examples(spark):
    rows = [("the thing", "en"), ("other words", "en"), ("ein ding", "de")]
    unique_df, duplicated_df = (
        spark.createDataFrame(rows + rows[:1] * copies, EXAMPLES_SCHEMA)
        for copies in (0, 500)
    )
    assert (TrigramModel.fit(unique_df)[1] == TrigramModel.fit(duplicated_df)[1]).all()


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "languages.json"))
    reloaded = TrigramModel.load(spark, str(tmp_path / "languages.json"))
    assert reloaded.languages == model.languages
    assert (reloaded.log_probabilities == model.log_probabilities).all()


def test_unambiguous_text_overrides_markup_url_and_boilerplate(spark, model):
    rng = random.Random(17)
    boilerplate = f"<nav>{generate_sentences(rng, 500, 'de')}</nav><script>'<p>{generate_sentences(rng, 500)}'</script>"
    pages = [
        (
            "http://a.example.de/",
            make_html_page(boilerplate + generate_sentences(rng, 30, "fr"), "de"),
        )
    ]
    pages += [
        page
        for lang in SYLLABLES
        for page in make_site_pages("http://a.example.de/", lang, 20)
    ]
    predictions = predict_page_languages(spark, model, pages)
    assert [row.language for row in predictions] == ["fr"] + ["en"] * 20 + [
        "de"
    ] * 20 + ["fr"] * 20
    assert predictions[0].declared_language == "de"


def test_page_without_text_falls_back_to_markup_host_domain_or_suffix(
    spark, model, nothing_is_small
):
    expected_languages = {
        ("http://new.test/", "de-AT"): "de",
        ("http://user@FR.sites.example:80/", None): "fr",
        ("http://new.sites.example/", None): "de",
        ("http://new.other.example/", None): "en",
        ("http://example.fr/", None): "fr",
        ("http://example.at/", None): "de",
        (None, None): "en",
    }
    pages = [
        (url, make_html_page("123", declared_lang))
        for url, declared_lang in expected_languages
    ]
    pages += make_site_pages("http://fr.sites.example/", "fr", 40) + make_site_pages(
        "http://de.sites.example/", "de", 80
    )
    pages += make_site_pages("http://big.example/", "en", 150)
    predictions = predict_page_languages(spark, model, pages)[: len(expected_languages)]
    assert [row.language for row in predictions] == list(expected_languages.values())
    assert all(
        row.text_language is None and 1 / 3 < row.probability < 1 for row in predictions
    )


def test_language_declared_by_all_pages_is_uninformative(spark, model):
    pages = [
        ("http://a.example/", make_html_page("", "en")),
        *make_site_pages("http://a.example/", "de", 100, "en"),
    ]
    pages += make_site_pages("http://b.example/", "en", 100, "en")
    assert predict_page_languages(spark, model, pages)[0].language == "de"


def test_handles_edge_case_rows(spark, model):
    french_text = generate_sentences(random.Random(18), 20, "fr")
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no address", make_html_page("<br>" * 300_000 + french_text, "xx")),
    ]
    rows += [(None, "http://a.example/", french_text + "<script" * 50_000)] * 2
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    predictions = identify_languages(pages, model).select(
        "page_id", "text_language", "language"
    )
    assert Counter(map(tuple, predictions.collect())) == Counter(
        [
            (1, None, "fr"),
            (2, None, "fr"),
            (3, "fr", "fr"),
            (None, "fr", "fr"),
            (None, "fr", "fr"),
        ]
    )
    empty_model = TrigramModel.fit(spark.createDataFrame([], EXAMPLES_SCHEMA))
    assert {
        row.language for row in identify_languages(pages, empty_model).collect()
    } == {"und"}
