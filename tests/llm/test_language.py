from __future__ import annotations

import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from epitally.llm.language import fit_language_model, identify_languages
from epitally.llm.web import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from epitally.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)

# "Taxi" is equally likely in every language, so only page metadata can disambiguate it.
WORDS = {
    "de": "der und nicht schön zwischen wurde taxi",
    "en": "the with would thought show any taxi",
    "fr": "les déjà beaucoup pourquoi voix taxi",
}


def random_sentence(language, seed, length=30):
    return " ".join(random.Random(seed).choices(WORDS[language].split()[:-1], k=length))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"{words} " * 9, language) for language, words in WORDS.items()]
    rows += [(None, "it"), ("12 34", "pt"), ("unlabelled", None), ("the", " EN-gb")]
    return fit_language_model(create_small_df(spark, rows, "text string, lang string"))


def run_language_detection(spark, model, rows):
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    df = create_small_df(
        spark, indexed_rows, "number int, text string, declared string, host string"
    )
    input_cols = {name: col(name) for name in ("text", "declared", "host")}
    predictions = identify_languages(
        with_conflicting_columns(df).repartition(3), model, **input_cols
    )
    return predictions.orderBy("number")


def languages(spark, model, test_rows, background_rows):
    return [
        row.language
        for row in run_language_detection(
            spark, model, test_rows + background_rows
        ).take(len(test_rows))
    ]


def test_metadata_determines_language_of_short_texts_only(spark, model):
    hosts = {"de": "www.eins.test", "en": "a.two.test", "fr": "b.two.test"}
    background_rows = [
        (random_sentence(lang, i), lang, host)
        for lang, host in hosts.items()
        for i in range(40)
    ]
    cases = {
        ("taxi", "FR-ca", None): "fr",
        ("taxi", "de", None): "de",
        ("taxi", None, "a.two.test"): "en",
        ("taxi", "zz", "B.two.test."): "fr",
        ("taxi", None, "new.eins.test"): "de",
        ("taxi", None, "new.example.fr"): "fr",
        ("taxi", None, "new.example.co.uk"): "en",
        (random_sentence("de", 0, 100_000), "fr", "b.two.test"): "de",
    }
    assert model.languages == ("de", "en", "fr")
    assert languages(spark, model, list(cases), background_rows) == list(cases.values())


def test_posterior_matches_row_by_row_reference(spark, model):
    rng = random.Random(1)
    hosts = [None, "a.one.test", "b.one.test", "c.two.test", "d.three.example"]
    texts = [
        "taxi",
        "und taxi",
        "show",
        "les",
        "der the",
        *(random_sentence(lang, 0) for lang in WORDS),
    ]
    rows = [tuple(map(rng.choice, (texts, [None, *WORDS], hosts))) for _ in range(80)]
    votes = np.array(model.votes(pa.array([row[0] for row in rows])).to_pylist())

    def update_prior(prior, predicate):
        total = votes[[predicate(i, row[2]) for i, row in enumerate(rows)]].sum(axis=0)
        return (total + 5 * prior) / (total.sum() + 5)

    def count_shared_labels(host, other_host):
        pairs = (
            zip(host.split("."), other_host.split("."), strict=True)
            if host and other_host
            else ()
        )
        return sum(left == right for left, right in pairs)

    declared_counts = np.array(
        [votes[[row[1] == lang for row in rows]].sum(axis=0) for lang in WORDS]
    )
    declared_prior = 0.025 + 0.9 * np.eye(3, 4)
    likelihoods = (
        declared_counts + 5 * declared_prior / declared_prior.sum(axis=0)
    ) / (declared_counts.sum(axis=0) + 5)
    for row_index, actual in enumerate(
        run_language_detection(spark, model, rows).collect()
    ):
        prior = update_prior(0.25, lambda i, _: i != row_index)
        for depth in (1, 2, 3):
            prior = update_prior(
                prior,
                lambda i, host: i != row_index
                and count_shared_labels(actual.host, host) == depth,
            )
        joint = (
            votes[row_index]
            * prior
            * dict(zip(WORDS, likelihoods, strict=True)).get(actual.declared, 1)
        )
        assert actual.language == [*WORDS, "und"][joint.argmax()]
        assert actual.confidence == pytest.approx(joint.max() / joint.sum())


def test_ties_resolve_to_first_language_and_output_overwrites_existing_columns(spark):
    schema = "text string, lang string, language int, confidence int, accepted int"
    tied_df = create_small_df(
        spark, [("same words", lang, 0, 0, 0) for lang in ("nn", "nb")], schema
    )
    predictions = identify_languages(
        tied_df, fit_language_model(tied_df), text=col("text")
    )
    assert predictions.columns == tied_df.columns
    assert [row.language for row in predictions.collect()] == ["nb", "nb"]
    with pytest.raises(ValueError, match="names 2 languages"):
        fit_language_model(tied_df, max_languages=1)


def test_discounts_language_declared_by_every_page(spark, model):
    background_rows = [(random_sentence("de", i), "en", None) for i in range(200)]
    background_rows += [(random_sentence("en", i), "en", None) for i in range(20)]
    assert languages(spark, model, [("taxi", "en", None)], background_rows) == ["de"]


def test_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    rejected = [None, "", "12 + 34 = 🙂", "это совсем другой язык", "这是另一种语言"]
    result = run_language_detection(
        spark,
        model,
        [(text, "en", "one.test") for text in (*rejected, *EDGE_CASE_TEXTS)],
    )
    rows = result.collect()
    assert [(row.language, row.accepted) for row in rows[:5]] == [("und", False)] * 5
    assert len(rows) == 5 + len(EDGE_CASE_TEXTS) and all(
        0 <= row.confidence <= 1 for row in rows
    )
    assert_extra_columns_preserved(result)


def test_learns_every_language_in_large_label_set(spark):
    # Each synthetic language repeats a single random word unique to it.
    words = [
        "".join(random.Random(seed).choices(ascii_lowercase, k=12))
        for seed in range(300)
    ]
    rows = [(f"{word} " * (5 + i), f"x{i}") for i, word in enumerate(words)]
    docs = create_small_df(spark, rows, "text string, lang string")
    predictions = identify_languages(
        docs, fit_language_model(docs), text=col("text")
    ).collect()
    assert sum(row.accepted and row.language == row.lang for row in predictions) == 300


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert run_language_detection(spark, model, []).collect() == []
    empty_model = fit_language_model(
        create_small_df(spark, [], "text string, lang string")
    )
    assert languages(spark, empty_model, [("the show", "en", None)] * 2, []) == [
        "und",
        "und",
    ]


def test_held_out_accuracy_using_text_only(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    fitted_model = fit_language_model(docs.filter("doc_id % 2 = 0"))
    predictions = identify_languages(
        docs.filter("doc_id % 2 = 1"), fitted_model, text=col("text")
    )
    assert (
        predictions.selectExpr("avg(int(accepted AND language = lang))").first()[0]
        > 0.97
    )


def test_parses_html_and_urls(spark):
    html = lit(
        "<HTML class=x xml:lang='de-AT'><script>a = '</p>'</script><nav>menu</nav>"
        "<!-- note --><p>eins&nbsp;<b>zwei</b> 1 < 2</p><style>unclosed"
    )
    host = extract_host(lit("HTTPS://me@Shop.Example.co.uk:8080/a.b?c"))
    extracted_cols = [
        extract_visible_text(html),
        extract_declared_language(html),
        host,
        extract_domain(host),
        extract_tld(host),
    ]
    null_cols = [
        extract_declared_language(lit("<p>")),
        extract_host(lit("x")),
        extract_domain(lit("10.0.0.1")),
    ]
    text, *metadata = spark.range(1).select(*extracted_cols, *null_cols).first()
    assert text.split() == ["eins", "zwei", "1", "<", "2"]
    assert metadata == [
        "de-AT",
        "shop.example.co.uk",
        "example.co.uk",
        "uk",
        None,
        None,
        None,
    ]


def test_html_extraction_preserves_visible_text(spark):
    cases = {
        "<nav-bar>one</nav-bar><p>two</p><footer-note>three": "one two three",
        '<script src="a.js"/>one<style/>two<nav/>three': "one two three",
        "<NAV class=a><a>menu</a></nav >one<nav>two<footer>three": "one two three",
        "d&eacute;j&agrave; &#1056;&#x438;&#1084; &lt;b&gt; R&D": "déjà Рим <b> R&D",
        f"one&#{'9' * 5000};two": "one two",
        "<nav>" * 50_000 + "one": "one",
    }
    df = create_small_df(spark, [(html,) for html in [*cases, None]], "html string")
    *texts, null_result = (
        text for (text,) in df.select(extract_visible_text(col("html"))).collect()
    )
    assert ([" ".join(text.split()) for text in texts], null_result) == (
        list(cases.values()),
        None,
    )
