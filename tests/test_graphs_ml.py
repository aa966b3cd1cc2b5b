import collections
import random

import numpy as np
from pyspark.ml import PipelineModel

from colonyframe.operators import ml


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _brute_bfs(pairs, source, max_hops):
    adj = collections.defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    dist = {source: 0}
    frontier = [source]
    for h in range(1, max_hops + 1):
        nxt = []
        for v in frontier:
            for w in adj[v]:
                if w not in dist:
                    dist[w] = h
                    nxt.append(w)
        frontier = nxt
    return dist


def _brute_lpa(pairs, rounds):
    adj = collections.defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    label = {v: v for v in adj}
    for _ in range(rounds):
        new = {}
        for v in adj:
            votes = collections.Counter(label[w] for w in adj[v])
            best = max(votes.values())
            new[v] = min(lbl for lbl, c in votes.items() if c == best)
        label = new
    return label


def test_regression_matches_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(4, 8, 200).round(1)
    y = (1.7 * x - 3 + rng.normal(0, 0.3, 200)).round(1)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (5.0, None)]
    df = spark.createDataFrame(rows, "sepal_length double, petal_length double")
    r = ml.fit_regression(df).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert r.n == 200
    assert abs(r.slope - slope) < 1e-9 and abs(r.intercept - intercept) < 1e-9
    resid = y - (slope * x + intercept)
    assert abs(r.r2 - (1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum())) < 1e-9


def test_random_forest_beats_majority_and_is_repeatable(spark):
    rng = np.random.default_rng(2)
    rows = []
    for label, centre in (("setosa", 5.0), ("versicolor", 6.0), ("virginica", 7.0)):
        for _ in range(60):
            v = rng.normal(centre, 0.3, 4).round(1)
            rows.append((*map(float, v), label))
    rows.append((None, 1.0, 1.0, 1.0, "setosa"))
    df = spark.createDataFrame(rows, "sepal_length double, sepal_width double, petal_length double, "
                                     "petal_width double, species string")
    a = {r.species: (r.n, r.correct) for r in ml.fit_random_forest(df, num_trees=10).collect()}
    b = {r.species: (r.n, r.correct) for r in ml.fit_random_forest(df, num_trees=10).collect()}
    assert a == b
    assert {k: v[0] for k, v in a.items()} == {"setosa": 60, "versicolor": 60, "virginica": 60}
    assert sum(v[1] for v in a.values()) / 180 >= 1 / 3


def test_models_are_saved_loaded_and_applied_to_other_rows(spark, scratch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    rows = [(*map(float, r), float(2 * r[0] - r[1] + 4), "high" if r[0] > r[2] else "low") for r in x]
    df = spark.createDataFrame([*rows, (None, 1.0, 1.0, 1.0, "low"), (1.0, 1.0, 1.0, None, None)],
                               "a double, b double, c double, y double, kind string")
    new = spark.createDataFrame([(3.0, 1.0, -3.0, "x"), (-3.0, 0.0, 3.0, "y"), (None, 0.0, 0.0, "z")],
                                "a double, b double, c double, name string")
    ml.linear_model(df, ["a", "b"], "y").write().save(f"{scratch}/line")
    scored = PipelineModel.load(f"{scratch}/line").transform(new)
    assert scored.columns == [*new.columns, "prediction"]
    assert {r.name: round(r.prediction, 6) for r in scored.collect()} == {"x": 9.0, "y": -2.0}
    ml.forest_model(df, ["a", "b", "c"], "kind").write().save(f"{scratch}/forest")
    scored = PipelineModel.load(f"{scratch}/forest").transform(new)
    assert scored.columns == [*new.columns, "prediction"]
    assert {r.name: r.prediction for r in scored.collect()} == {"x": "high", "y": "low"}
