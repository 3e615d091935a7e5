"""Compare jobs whose index, model or matrix may not fit on one machine with single-node reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from foldwise.models.trees.forest import RandomForest
from foldwise.operators.points import POINT
from foldwise.plans.surveys import build_traveller_vectors
from tests.support import brute_force as plain
from tests.support.brute_force import assert_close
from tests.support.job_runs import runs
from tests.support.tables import collect_pandas


def read_labelled_crashes(run) -> pd.DataFrame:
    crashes = (
        run.input("crashes").drop_duplicates("crash_id").dropna(subset="injuries_total")
    )
    return (
        crashes.assign(injured=crashes.injuries_total > 0)
        .set_index("crash_id")
        .sort_index()
    )


@runs("survey_lookalike_travellers")
def test_lookalike_search_achieves_reported_recall(run, spark):
    travellers = collect_pandas(
        build_traveller_vectors(spark, run.data_dir), "id"
    ).set_index("id")
    points = np.vstack(travellers[POINT])
    query_ids = travellers.index[travellers.index % 100 == 0]
    exact_distances = pd.DataFrame(
        plain.distances(np.vstack(travellers[POINT][query_ids]), points),
        query_ids,
        travellers.index,
    )
    assert points.shape[1] >= 17 and run.rows.groupby(
        "id"
    ).neighbour_id.nunique().to_dict() == dict.fromkeys(query_ids, 10)
    assert_close(
        run.rows.distance,
        [exact_distances.at[row.id, row.neighbour_id] for row in run.rows.itertuples()],
    )
    kth_distance = pd.Series(np.sort(exact_distances)[:, 10], query_ids)
    recall = (run.rows.distance.to_numpy() <= kth_distance[run.rows.id] + 1e-9).mean()
    assert recall >= 0.95
    assert_close(run.report("recall").query("used").recall, [recall])
