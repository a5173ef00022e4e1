"""Boosted trees and the quality classifier: accuracy on documents that no fit has seen."""

import random

import numpy as np
from pyspark.sql import functions as F

from heliocast.llm import boosted_trees, text_classifier


def walk(model, row):
    """Score of one row, tree by tree and node by node."""
    total = model.base
    for features, thresholds, values in zip(model.features, model.thresholds, model.values):
        node = 0
        while node < len(features):
            node = 2 * node + 1 + int(row[features[node]] > thresholds[node])
        total += values[node - len(features)]
    return 1 / (1 + np.exp(-total))


def test_trees_learn_a_rule_and_are_walked_rightly():
    rng = np.random.default_rng(5)
    rows = rng.random((4000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    model = boosted_trees.fit(rows[:3000], labels[:3000])
    scores = model.score(rows[3000:])
    assert np.mean((scores > 0.5) == labels[3000:]) > 0.97
    assert np.allclose(scores[:50], [walk(model, row) for row in rows[3000:3050]])


def test_one_label_or_no_rows_give_a_constant():
    rows = np.ones((5, 2))
    assert boosted_trees.fit(rows, np.ones(5)).score(rows).min() > 0.5
    assert boosted_trees.fit(rows[:0], np.ones(0)).score(rows).tolist() == [0.5] * 5


def test_classifier_tells_made_up_junk_from_prose(spark, docs):
    rnd = random.Random(2)
    words = ["river", "stone", "the", "of", "walked", "and", "morning", "light", "to", "quiet"]
    texts = [" ".join(rnd.choice(words) + ("###" if i % 3 == 0 and rnd.random() < 0.5 else "") for _ in range(rnd.randint(20, 200)))
             for i in range(600)]
    rows = docs([*texts, None, "", texts[0]])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)] + [(None, 1), (700, None)], "doc_id int, label int")
    model = text_classifier.fit_classifier(rows, labels)
    scored = text_classifier.score_texts(rows, model).withColumn("held_out", text_classifier.fold("doc_id") == 0)
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == 603 and all(0 <= r.score <= 1 for r in got.values())
    held = [i for i in range(600) if got[i].held_out]
    assert len(held) > 60 and np.mean([(got[i].score > 0.5) == (i % 3 != 0) for i in held]) > 0.95
    assert got[602].score == got[0].score and got[600].score == got[601].score


def test_no_label_of_the_held_out_fold_is_learnt(spark, docs):
    rows = docs([f"word {'#' * (i % 7)} " * (i % 30) for i in range(300)])
    labels = rows.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    turned = labels.withColumn("label", F.when(text_classifier.fold("doc_id") == 0, 1 - F.col("label")).otherwise(F.col("label")))
    a, b = (text_classifier.fit_classifier(rows, x) for x in (labels, turned))
    assert np.array_equal(a.values, b.values) and np.array_equal(a.thresholds, b.thresholds)


def test_empty_tables_give_no_rows(spark, docs):
    model = text_classifier.fit_classifier(docs([]), spark.createDataFrame([], "doc_id bigint, label int"))
    assert text_classifier.score_texts(docs([]), model).count() == 0
