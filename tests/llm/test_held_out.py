"""Test that held-out labels do not leak and that severity follows the cumulative-link formula."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

from quarterwatt.llm import queries
from quarterwatt.llm.toxicity import fit_toxicity
from tests.compare import assert_tables_equal
from tests.llm.corpora import make_df, generate_words

# Synthetic languages, distinguished by their consonants.
ALPHABETS = {"aa": "bdg", "bb": "klm"}


def write_tables(output_dir, should_corrupt) -> str:
    """Write synthetic documents, corrupting the label, language and source of the selected ones."""
    rng, rows = random.Random(0), []
    for doc_id in range(120):
        lang = rng.choice(list(ALPHABETS))
        quality = rng.randrange(2)
        source = "web"
        words = generate_words(rng, 30, ALPHABETS[lang])
        text = " ".join(words if quality else words[:2] * 15)
        if should_corrupt(zlib.crc32(str(doc_id).encode())):
            lang, quality, source = "zz", 1 - quality, "other"
        rows.append((doc_id, text, lang, source, quality))
    docs_pdf = pd.DataFrame(
        rows, columns=["doc_id", "text", "lang", "source", "quality"]
    )
    output_dir.mkdir()
    docs_pdf.drop(columns="quality").to_parquet(output_dir / "documents.parquet")
    docs_pdf[["doc_id", "quality"]].to_parquet(output_dir / "labels.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "folds", "unseen"),
    [(queries.quality_scores, 5, 0), (queries.languages, 4, 2)],
)
def test_corrupting_held_out_labels_does_not_change_predictions(
    spark, tmp_path, query, folds, unseen
):
    expected = query(spark, write_tables(tmp_path / "true", lambda _: False)).toArrow()
    corrupted_dir = write_tables(
        tmp_path / "falsified", lambda crc: crc % folds == unseen
    )
    assert sum(expected["held_out"].to_pylist()) >= 10
    assert_tables_equal(query(spark, corrupted_dir), expected)


def test_severity_is_expected_grade_under_cumulative_link_model(spark):
    # 'zof' is a synthetic insult, too short to have stems, so it is the only feature.
    word_counts = [
        (num_toxic, 20 + n) for n in range(20) for num_toxic in (0, 0, 0, 2, 3, 5, 9)
    ]
    rows = [
        (n, "Zof! " * num_toxic + "ba " * num_clean, num_toxic // 2)
        for n, (num_toxic, num_clean) in enumerate(word_counts)
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs_df.drop("toxic"), docs_df.drop("text"))
    (weight,), severity_by_id = model.weights, dict(
        model.score(docs_df).select("doc_id", "severity").collect()
    )

    for doc_id, (num_toxic, num_clean) in enumerate(word_counts):
        cumulative_probs = 1 / (
            1
            + np.exp(
                weight * 100 * num_toxic / (num_toxic + num_clean + 100)
                - model.thresholds
            )
        )
        expected = np.diff([0, *cumulative_probs, 1]) @ [0, 1, 2, 4]
        assert severity_by_id[doc_id] == pytest.approx(expected, abs=1e-4)
