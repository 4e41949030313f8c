"""A small synthetic classification dataset with a known signal."""

import random

from tests.support import pairwise_auc, collect_rows, table

SCHEMA = """
    id bigint, y int, signal double, noise double, constant int, empty double,
    kind string, remark string
"""


def make_synthetic_rows(n_rows: int, seed: int = 0) -> list[tuple]:
    """Generate rows where ``signal``, which is sometimes null, is the only predictive feature."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(n_rows):
        y = int(rng.random() < 0.2)
        signal = None if row_id % 20 == 0 else rng.gauss(2.5 * y, 1)
        kind = rng.choice(["a", "A", "", None])
        rows.append(
            (
                row_id,
                y,
                signal,
                float(row_id % 3),
                1,
                None,
                kind,
                f"remark {seed} {row_id}",
            )
        )
    return rows


def make_synthetic_df(spark, n_rows: int, seed: int = 0, partitions: int = 3):
    """Return the output of ``make_synthetic_rows`` as a DataFrame."""
    return table(spark, SCHEMA, make_synthetic_rows(n_rows, seed), partitions)


def compute_holdout_auc(spark, model) -> float:
    """Compute the model's ROC AUC on a synthetic holdout set."""
    return pairwise_auc(
        collect_rows(model.score(make_synthetic_df(spark, 1_000, seed=99), ["y"]))
    )
