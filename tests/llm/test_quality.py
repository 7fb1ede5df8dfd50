import numpy as np

from tripmart.llm import jobs, quality
from tripmart.llm.quality import classify, fit_label_model


def test_agrees_with_held_out_labels(spark, corpus_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{corpus_dir}/labels.parquet").collect()}
    kept = {r.doc_id: r.kept for r in jobs.document_quality(spark, corpus_dir).collect()}
    good = [kept[i] for i, q in labels.items() if q == 1 and i in kept]
    bad = [kept[i] for i, q in labels.items() if q == 0 and i in kept]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.05


def test_accuracies_are_recovered():
    rng = np.random.default_rng(1)
    accuracy = np.array([0.95, 0.85, 0.75, 0.65])
    truth = rng.choice([-1, 1], p=[0.3, 0.7], size=20_000)
    votes = np.where(rng.random((20_000, 4)) < accuracy, truth[:, None], -truth[:, None])
    votes[rng.random(votes.shape) < 0.3] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts.astype(float))
    assert np.abs(model.accuracies() - accuracy).max() < 0.03 and abs(model.share_good - 0.7) < 0.03


def test_scorer_is_fitted_on_a_bounded_number_of_texts_with_words(documents, monkeypatch):
    seen = []
    fit = quality.fit_scorer
    monkeypatch.setattr(quality, "fit_scorer", lambda x, target: seen.append(len(x)) or fit(x, target))
    rows = [(i, None) for i in range(300)] + [(i, " ") for i in range(300)] + [(i, f"One plain sentence, number {i % 7}.") for i in range(400)]
    quality.train(documents(rows + [(1, "The same row again.")] * 300), fitted=100)
    quality.train(documents(rows), fitted=1000)
    assert 0 < seen[0] <= 100 and seen[1] == 400


def test_odd_rows(documents):
    assert classify(documents([])).count() == 0
    rows = classify(documents([(1, None), (2, ""), (2, ""), (None, " \n"), (3, "Just one plain sentence.")])).collect()
    assert [r.quality_score for r in rows if r.doc_id != 3] == [0.0] * 4
