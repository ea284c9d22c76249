"""Reports over hand-worked rows, some without a prediction or a confidence."""

from __future__ import annotations

from tabaudit.operators import metrics


def test_support_counts_rows_without_a_prediction(spark):
    rows = [("m", 1, 1), ("m", 1, 0), ("m", 1, None), ("m", 0, 0), ("m", 0, None), ("m", 0, None)]
    df = spark.createDataFrame(rows, "model_id string, label int, prediction int")
    found = {r.row_label: r for r in metrics.classification_report(df, ["model_id"]).collect()}
    assert [found[name].support for name in ("0", "1", "accuracy", "macro avg", "weighted avg")] == [3, 3, 6, 6, 6]
    assert (found["1"].precision, found["1"].recall, found["0"].precision, found["0"].recall) == (1.0, 0.5, 0.5, 1.0)
    assert found["accuracy"].f1 == 2 / 3 and found["weighted avg"].precision == 0.75
