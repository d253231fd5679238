import os

import numpy as np
import pyarrow as pa

from starhouse.llm import quality
from starhouse.sources.tables import read_table


def test_grades_are_told_apart_on_held_out_rows(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rated = read_table(spark, data_dir, "documents").join(
        quality.grades_from_labels(read_table(spark, data_dir, "labels")), "doc_id").select("doc_id", "text", "grade")
    model = quality.train_quality_model(rated.drop("grade"), rated.where("doc_id % 4 > 0").drop("text"), 3)
    rows = quality.score_quality(rated.where("doc_id % 4 = 0"), model).join(rated.drop("text"), "doc_id").collect()
    kept = np.array([r.top_probability >= 0.5 for r in rows])
    grades = np.array([r.grade for r in rows])
    assert kept[grades == 2].mean() > 0.95
    assert kept[grades < 2].mean() < 0.25
    assert np.mean([r.expected_grade for r in rows if r.grade == 2]) > np.mean([r.expected_grade for r in rows if r.grade == 0])


def test_thresholds_ascend_and_probabilities_fall():
    # Made-up ratings: "awful" texts below "plain" ones below "fine" ones.
    texts = pa.array([f"{word} text number {i}" for i in range(60) for word in ("awful", "plain", "fine")])
    model = quality.fit_ordinal(texts, np.tile([0, 1, 2], 60), 3)
    assert (np.diff(model.thresholds) > 0).all()
    tails = model.tails(pa.array(["awful text", "plain text", "fine text", "", None, "word " * 200_000]))
    assert (tails[:, 0] > tails[:, 1]).all() and np.isfinite(tails).all()
    assert list(np.argsort(tails[:3].sum(axis=1))) == [0, 1, 2]


def test_empty_tables_and_missing_ratings(spark):
    rated = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, grade int")
    model = quality.train_quality_model(rated.drop("grade"), rated.drop("text"), 3)
    documents = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5)], "doc_id long, text string, expected_grade double")
    assert {r.doc_id for r in quality.score_quality(documents, model).collect()} == {1, 2}
    assert quality.score_quality(documents.limit(0), model).count() == 0
