"""Test that the toxicity, quality and language classifiers generalize to unseen documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from quarterwatt.llm import language
from quarterwatt.llm.fitting import sample_labelled_docs, sigmoid
from quarterwatt.llm.language import fit_language_filters
from quarterwatt.llm.quality import fit_quality, fit_temperature
from quarterwatt.llm.queries import read_table
from quarterwatt.llm.random_indexing import fit_word_vectors
from quarterwatt.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    with_extra_columns,
)

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9000),
    (None, "bada"),
    (9100, "bada"),
    (9100, "bada"),
]
# Synthetic languages, distinguished by their consonants.
ALPHABETS = {"aa": "bdg", "bb": "klm", "cc": "rñß"}


@pytest.fixture(scope="module")
def graded(spark):
    """Create documents whose toxicity grade increases with the frequency of synthetic insults."""
    rng, rows = random.Random(0), []
    for doc_id in range(800):
        level = rng.choice([0, 0, 0, 1, 2, 3])
        insults = [f"Zorf{suffix}," for suffix in generate_words(rng, 3 * level)]
        words = generate_words(rng, 60 - len(insults)) + insults
        rows.append((doc_id, " ".join(rng.sample(words, 60)), [0, 1, 2, 5][level]))
    return make_df(spark, rows, "doc_id long, text string, level int")


@pytest.fixture(scope="module")
def toxicity(spark, graded):
    docs_df = graded.drop("level").union(make_df(spark, EDGE_CASE_ROWS))
    edge_case_labels_df = make_df(
        spark, [(9000, 0), (9001, None), (None, 1), (9100, 0)], "a long, b int"
    )
    labels_df = graded.where("doc_id < 600").drop("text").union(edge_case_labels_df)
    return fit_toxicity(
        with_extra_columns(docs_df, "label", "level"), labels_df, "level"
    )


def test_toxicity_predicts_ordinal_grades_for_unseen_documents(graded, toxicity):
    scored_pdf = toxicity.score(graded.where("doc_id >= 600")).toPandas()
    assert (
        toxicity.grades.tolist() == [0, 1, 2, 5]
        and (np.diff(toxicity.thresholds) > 0).all()
    )
    assert (scored_pdf.grade == scored_pdf.level).mean() > 0.95
    assert (scored_pdf.severity - scored_pdf.level).abs().mean() < 0.1
    assert (scored_pdf.toxic == (scored_pdf.level > 0)).all()


def test_toxicity_scores_full_text_and_handles_edge_cases(spark, toxicity):
    clean_text = "bada " * 600_000
    docs_df = make_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, clean_text + "zorfbo"),
            (2, clean_text + "ZORFBO " * 60_000),
        ],
    )
    rows = toxicity.score(with_extra_columns(docs_df, "severity", "results")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and {row.results for row in rows} == {
        "extra"
    }
    assert [row.doc_id for row in rows if row.toxic] == [2]
    assert len({row.severity for row in rows if row.doc_id not in (1, 2)}) == 1


@pytest.mark.parametrize(("rows", "grade"), [([], 0), ([(1, "bada", 2)], 2)])
def test_toxicity_is_constant_with_fewer_than_two_grades(spark, rows, grade):
    train_df = make_df(spark, rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(train_df, train_df)
    assert model.score(train_df).count() == len(rows)
    assert {
        row.severity for row in model.score(make_df(spark, EDGE_CASE_ROWS)).collect()
    } == {grade}


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_tables
):
    docs_df, labels_df = (
        read_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs_df, labels_df.where("doc_id % 4 != 0"))
    # Low-quality documents can be labelled toxic even though the toxic words are no longer present.
    test_df = labels_df.where("doc_id % 4 = 0 AND (quality = 1 OR toxic = 0)")
    test_df = test_df.selectExpr("doc_id", "toxic = 1 AS truth")
    scored_pdf = (
        model.score(docs_df.join(test_df, "doc_id")).select("toxic", "truth").toPandas()
    )
    assert (
        scored_pdf.toxic[scored_pdf.truth].mean() > 0.95
        and scored_pdf.toxic[~scored_pdf.truth].mean() < 0.005
    )


def test_toxicity_keeps_all_predictive_features(spark):
    # Each toxic text has twenty unique synthetic insults and appears three times.
    toxic_texts = [" ".join(f"{20 * i + j:04d}" for j in range(20)) for i in range(300)]
    labelled_rows = [(text, 1) for text in toxic_texts * 3] + [("so it goes", 0)] * 9000
    train_df = make_df(
        spark,
        [(n, *row) for n, row in enumerate(labelled_rows)],
        "a long, b string, c int",
    )
    train_df = train_df.toDF("doc_id", "text", "level")
    model = fit_toxicity(train_df, train_df, "level")
    assert len(model.features) == 2 * 6000
    assert model.score(train_df).where("grade != level").isEmpty()


def test_labelled_sample_is_bounded_and_independent_of_row_order(graded):
    samples = [
        sample_labelled_docs(df, df, "level", 50)
        for df in (graded, graded.orderBy("text"))
    ]
    first, second = (sorted(sample.collect()) for sample in samples)
    assert len(first) == 50 and first == second


def test_words_in_similar_contexts_have_similar_vectors(spark):
    sentences = [
        "a red cat sat down",
        "a red dog sat down",
        "we go home by bus",
        "so it is",
    ] * 20
    vectors = fit_word_vectors(make_df(spark, enumerate(sentences)))
    cat, dog, home = vectors.pool(pa.array(["cat", "dog", "home"]))[:, :-3]
    assert cat @ dog > 0.99 and cat @ home < 0.5


def test_predicts_quality_for_unseen_and_edge_case_documents(spark):
    rng, rows = random.Random(1), []
    vocabulary = generate_words(rng, 300)
    # Deliberately corrupt the synthetic text; ``str`` leaves it unchanged.
    transforms = [str, str, "{}###".format, "{0} {0} {0} {0}".format, str.upper]
    for doc_id in range(600):
        transform = rng.choice(transforms)
        words = rng.choices(vocabulary, k=rng.randint(20, 80))
        rows.append((doc_id, " ".join(map(transform, words)), int(transform is str)))
    rows += [(*row, None) for row in [*EDGE_CASE_ROWS, (9200, "bada### " * 400_000)]]
    docs_df = make_df(spark, rows, "doc_id long, text string, quality int")
    docs_df = with_extra_columns(docs_df, "score", "pooled")
    scored_pdf = (
        fit_quality(docs_df, docs_df.where("doc_id < 400"))
        .score(docs_df)
        .drop("text")
        .toPandas()
    )

    test_pdf = scored_pdf[scored_pdf.doc_id.between(400, 599)]
    assert ((test_pdf.score > 0.5) == test_pdf.quality).mean() > 0.97
    assert len(scored_pdf) == len(rows) and scored_pdf.score.between(0, 1).all()
    assert scored_pdf.score[scored_pdf.doc_id.between(9000, 9002)].nunique() == 1
    assert scored_pdf.score[scored_pdf.doc_id == 9100].nunique() == 1
    assert set(scored_pdf.pooled) == {"extra"}


def test_quality_score_is_one_half_without_labels(spark):
    empty_df = make_df(spark, [], "doc_id long, text string, quality int")
    model = fit_quality(empty_df, empty_df)
    assert model.score(empty_df).collect() == []
    assert {
        row.score for row in model.score(make_df(spark, EDGE_CASE_ROWS)).collect()
    } == {0.5}


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


@pytest.fixture(scope="module")
def multilingual(spark):
    rng = random.Random(2)
    langs = rng.choices(list(ALPHABETS), [8, 1, 1], k=300)
    texts = [" ".join(generate_words(rng, 40, ALPHABETS[lang])) for lang in langs]
    return make_df(
        spark, zip(range(300), texts, langs), "doc_id long, text string, lang string"
    )


def test_identifies_language_of_unseen_and_edge_case_documents(spark, multilingual):
    edge_case_df = make_df(
        spark,
        [*EDGE_CASE_ROWS, (9200, "bada " * 1000 + "Kilo " * 500_000), (9300, "日本語")],
    )
    unlabelled_df = edge_case_df.withColumn("lang", when(col("doc_id") < 9003, "blank"))
    filters = fit_language_filters(
        multilingual.where("doc_id < 200").union(unlabelled_df)
    )
    assert filters.languages == list(ALPHABETS)

    docs_df = with_extra_columns(
        multilingual.where("doc_id >= 200").union(unlabelled_df), "score", "gram"
    )
    rows = {row.doc_id: row for row in filters.identify(docs_df).drop("text").collect()}
    assert all(
        rows[n].lang_pred == rows[n].lang and rows[n].score > 0.8
        for n in range(200, 300)
    )
    undetermined = {
        row.doc_id: row.score for row in rows.values() if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([9000, 9001, 9002, 9004, 9005], 0)
    assert [rows[n].lang_pred for n in (9003, 9300, 9100, None, 9200)] == ["aa"] * 4 + [
        "bb"
    ]
    # Not a tie: "iß" in this text is an n-gram of the third language.
    assert (
        rows[9006].lang_pred == "cc" and 0 == rows[9300].score < rows[9006].score < 0.1
    )


def test_language_prediction_corrects_for_bloom_filter_false_positives(
    spark, multilingual
):
    large_vocab_text = " ".join(generate_words(random.Random(3), 2000, "cfhjpqtvwxz"))
    train_df = multilingual.union(
        make_df(spark, [(0, large_vocab_text, "dd")], "a long, b string, c string")
    )
    filters = fit_language_filters(train_df, slot_count=8192)
    assert filters.false_positive_rates[3] > 0.6
    rng = random.Random(4)
    mixed_text = " ".join(
        generate_words(rng, 400, "klm") + generate_words(rng, 600, "ysn")
    )
    assert filters.identify(make_df(spark, [(1, mixed_text)])).first().lang_pred == "bb"


def test_bloom_filters_are_sized_for_largest_language_or_raise(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(generate_words(rng, n, "cfhjpqtvwxz")) for n in (30_000, 40)]
    rows = [(0, texts[0], "large"), (1, "bada gobi", "small"), (2, texts[1], None)]
    docs_df = make_df(spark, rows, "doc_id long, text string, lang string")
    monkeypatch.setattr(language, "_FEWEST_SLOTS", 64)
    filters = fit_language_filters(docs_df)
    padded_words = [f" {word} " for word in texts[0].split()]
    ngrams = {
        w[i : i + n]
        for w in padded_words
        for n in (3, 4, 5)
        for i in range(len(w) - n + 1)
    }
    assert len(filters.slots) / len(ngrams) == pytest.approx(12.36, abs=0.01)
    assert filters.false_positive_rates.max() == pytest.approx(0.01, rel=0.05)
    assert (
        filters.identify(docs_df).orderBy("doc_id").toPandas().lang_pred[2] == "large"
    )

    with pytest.raises(ValueError, match="the filter of large is full"):
        fit_language_filters(docs_df, slot_count=8192)
    monkeypatch.setattr(language, "MAX_FILTER_BYTES", 100_000)
    with pytest.raises(ValueError, match="min_uses"):
        fit_language_filters(docs_df)
    assert len(fit_language_filters(docs_df, min_uses=10).slots) < 100_000


def test_bloom_filters_support_more_than_eight_languages(spark):
    rows = [(n, f"{c}a{c}o {c}i{c}", c) for n, c in enumerate("bcdfghjklmn")]
    docs_df = make_df(spark, rows, "doc_id long, text string, lang string")
    assert fit_language_filters(docs_df).identify(docs_df).where(
        "lang = lang_pred"
    ).count() == len(rows)


def test_language_is_undetermined_without_training_data(multilingual):
    filters = fit_language_filters(multilingual.limit(0))
    assert filters.identify(multilingual.limit(0)).collect() == []
    assert {row.lang_pred for row in filters.identify(multilingual).collect()} == {
        "und"
    }
