import json
import math

import numpy as np
import pytest

from holdfast import SHOP
from holdfast.learning import mllib
from holdfast.learning.examples import TrainingSet
from holdfast.operators.cleaning import SchemaError
from holdfast.plans.promotion import promote_best_runs
from holdfast.runtime import run_concurrently
from holdfast.sources.tables import read_customers, read_table


def _raise_interrupted_error(*_, **__):
    raise InterruptedError("stopped by the test")


def test_holdout_rows_do_not_affect_model(spark, tiny):
    training_set = TrainingSet.prepare(read_customers(spark, tiny, SHOP), SHOP)
    perturbed_df = training_set.split.rows.selectExpr(
        "* EXCEPT (churn, tenure, draw, subset)",
        "if(subset = 'test', 1 - churn, churn) AS churn",
        "if(subset = 'test', 999, tenure) AS tenure",
    )
    refitted_model = mllib.fit_decision_tree(TrainingSet.prepare(perturbed_df, SHOP))
    assert refitted_model == mllib.fit_decision_tree(training_set)
