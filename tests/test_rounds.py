"""AUC after every boosting round: exact however scores are cut into ranges, and without a row per record and round."""

import numpy as np
import pytest

from tabaudit.functions.columns import income_class
from tabaudit.plans import models
from tabaudit.sources.tables import records_once


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return models.ensemble(spark, small_dir, "gbt-plain-a")


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    records = records_once(spark, small_dir).where("income is not null")
    return records.withColumn("label", income_class(records.income))


def test_no_row_per_record_and_round(model, labelled):
    plan = models.labelled_round_aucs(labelled, model)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "explode" not in plan


def test_one_class_has_no_auc(model, labelled):
    got = models.labelled_round_aucs(labelled.where("label = 1"), model).collect()
    assert len(got) == model.n_trees and all(r.auc is None for r in got)
