import math
import random

import numpy as np
import pyarrow as pa
import pytest
from riskframe.operators.metrics import roc_auc
from tests.support import collect_rows, table


@pytest.mark.parametrize("cuts", [[], [-1.0, 0.0, 0.25, 0.7]])
def test_run_based_auc_exactly_matches_per_score_auc(spark, cuts):
    rng = random.Random(0)
    scores = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        *(n / 40 for n in range(40)),
    ]
    rows = [
        tuple(map(rng.choice, (["a", None], [0, 1, 2, None], scores)))
        for _ in range(900)
    ]
    rows += [("unscored", 1, None), ("one class", 1, 0.5)]
    df = table(spark, "side string, y int, score double", rows)
    per_score_df, run_based_df = (
        roc_auc(df, "y", "score", ["side"], cuts, use_runs)
        for use_runs in (False, True)
    )
    assert sorted(collect_rows(run_based_df), key=repr) == sorted(
        collect_rows(per_score_df), key=repr
    )
