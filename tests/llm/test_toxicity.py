"""Toxicity scores: accuracy on labels that training did not see, and odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest

from lodestar.llm import toxicity
from lodestar.sources.tables import read_table


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = toxicity.score_documents(spark, folder)
    labels = read_table(spark, folder, "labels").filter("toxic is not null")
    rows = got.filter("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").collect()
    score, predicted, toxic = (np.array([r[c] for r in rows]) for c in ("score", "predicted", "toxic"))
    wins = score[toxic == 1][:, None] > score[toxic == 0][None, :]
    assert wins.mean() > 0.96
    assert predicted[toxic == 1].mean() > 0.7 and predicted[toxic == 0].mean() < 0.01
    assert got.count() == read_table(spark, folder, "documents").count()


def made_up_texts(spark):
    # Made-up texts; "foul" marks the toxic ones.
    rows = [(n, f"w{n} {'foul' if n % 2 else 'fair'} words said {n % 7}") for n in range(60)]
    return spark.createDataFrame(rows + [(100, None), (101, ""), (102, " .. "), (103, "FOUL " + "fine " * 300_000)], "doc_id long, text string")


def test_odd_rows_are_scored(spark):
    documents = made_up_texts(spark)
    labels = documents.selectExpr("doc_id", "if(doc_id < 60, doc_id % 2, null) as toxic")
    weights = toxicity.fit(documents, labels)
    assert 0 < np.count_nonzero(weights) < 200
    got = {r["doc_id"]: r["score"] for r in toxicity.score(documents.union(documents.filter("doc_id = 1")), weights).collect()}
    assert len(got) == 64 and min(got[n] for n in range(1, 60, 2)) > 0.7 > 0.3 > max(got[n] for n in range(0, 60, 2))
    assert got[100] == got[101] == got[102] and got[103] > 0.5


def test_without_labels_or_documents(spark):
    documents = made_up_texts(spark)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score(documents, toxicity.fit(documents, none)).collect()} == {0.5}
    assert toxicity.score(documents.limit(0), toxicity.fit(documents.limit(0), none)).isEmpty()


def test_sparse_training_equals_training_on_all_features():
    # Rare features are left out of training only where their weights would stay zero.
    texts = pa.array([f"a{n % 5} b{n % 3} only{n}" for n in range(80)])
    labels = np.array([n % 5 == 0 for n in range(80)]).astype(int)
    weights = toxicity.trained([texts], labels)
    numbers, owners = toxicity.once_each(*toxicity.features(texts))
    model = toxicity.FollowTheLeader((1 << toxicity.BITS) + 1)
    for _ in range(toxicity.EPOCHS):
        for text, label in enumerate(labels.tolist()):
            model.learn(np.append(numbers[owners == text], 1 << toxicity.BITS), label)
    assert np.allclose(model.weights(), weights)


@pytest.mark.parametrize("text,count", [("one", 1), ("one two", 3), ("one two three four", 4 + 3 + 2 + 1), ("", 0)])
def test_features_are_words_and_pairs(text, count):
    assert len(toxicity.features(pa.array([text, ""]))[0]) == count
