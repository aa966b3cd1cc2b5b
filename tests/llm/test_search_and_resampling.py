"""Ranked search, nearest vectors and resampling against plain Python and DuckDB, odd rows included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from colonyframe.llm import best, checksums, jobs, nearest, resampling, search

TERMS = ["ba", "Keran", "lodel", "mi", "NU2", "soé", "tagor", "vi", "x"]


def prose(seed, n):
    draw = random.Random(seed)
    return "".join(draw.choice(TERMS) + draw.choice([" ", " ", ", ", "-", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """``score`` and ``rank`` clash with added columns."""
    texts = [prose(i, 3 + 9 * i % 50) for i in range(40)]
    texts += [texts[3], texts[3].upper(), None, "", " ,;\n", "keran", "y" * 30_000, prose(77, 20_000)]
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)] + [(None, texts[5], None, None), (4, texts[4], "other", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, rank int").repartition(3)


def words_of(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def id_order(i):
    return (i is None, i or 0)


def ranked(documents, items, k):
    """The formula, document by document."""
    counted = [(i, Counter(words_of(t))) for i, t in documents if words_of(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            norm = 75 + 25 * sum(c.values()) * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                    * (10**9 * c[w] // (1000 * c[w] + 12 * norm)) for w in words_of(text) if w in c)
            scores.append((-s, id_order(i), i))
        out += [(item, r, i, -s) for r, (s, _, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("cells, chars", [(1 << 22, 16_000_000), (7, 30)])
def test_ranked_search(spark, docs, monkeypatch, cells, chars):
    monkeypatch.setattr(search, "_CELLS", cells)
    monkeypatch.setattr(search, "BLOCK_CHARS", chars)  # several blocks of items
    items = [("a", "Keran keran vi"), ("b", prose(5, 30)), ("c", None), ("d", "absent"), ("a", "Keran keran vi"), (None, "x, é")]
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id string, text string, doc_id int")
    found = search.rank_documents(docs, asked, k=4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = ranked([(r.doc_id, r.text) for r in docs.collect()], items, 4)
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_ranked_search_of_nothing(docs):
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0


def tables(data_dir, scale, *names):
    db = duckdb.connect()
    for name in names:
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{scale}/{name}.parquet'")
    return db


def test_benchmark_matches_equal_sql(spark, data_dir):
    expected = tables(data_dir, "sf0.01", "documents", "benchmark").execute(search.BENCHMARK_MATCHES_SQL).fetchall()
    found = jobs.benchmark_matches(spark, f"{data_dir}/sf0.01")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_nearest_vectors_equal_sql(spark, data_dir):
    expected = tables(data_dir, "sf0.01", "embeddings").execute(nearest.NEAREST_VECTORS_SQL).fetchall()
    assert sorted(map(tuple, jobs.nearest_vectors(spark, f"{data_dir}/sf0.01").collect())) == sorted(expected)


def test_nearest_with_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VALUES", 40)  # several blocks of queries
    draw = random.Random(1)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(700)]
    rows += [(1000 + i, [0.5] * 6) for i in range(300)]  # ties
    rows += [(2000, [0.0] * 6), (2001, [1.0]), (2002, [3e9] * 6), (2003, [-3e9] * 6), (3, [0.5] * 6), (None, [0.5] * 6)]
    unusable = [(3000, None), (3001, []), (3002, [1.0, None]), (3003, [float("nan")]), (3004, [float("-inf"), 1.0])]
    table = spark.createDataFrame([(*r, 7) for r in rows + unusable], "vec_id bigint, embedding array<double>, score int").repartition(5)
    asked = table.where("vec_id % 100 = 0 or vec_id > 1999 or vec_id is null")
    codes = [(i, [math.floor(256 * x) for x in v] + [0] * (6 - len(v))) for i, v in rows]
    expected = []
    for q, a in codes:
        if q is None or q % 100 == 0 or q > 1999:
            scored = sorted((-max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(a, b, strict=True)))), id_order(i), i)
                            for i, b in codes if i != q)
            expected += [(q, r, i, -s) for r, (s, _, i) in enumerate(scored[:5], 1)]
    assert sorted(map(tuple, nearest.nearest(table, asked).collect()), key=str) == sorted(expected, key=str)
    assert nearest.nearest(table.limit(0), asked).count() == nearest.nearest(table, asked.limit(0)).count() == 0


def test_pivots_leave_out_distant_vectors():
    draw = np.random.default_rng(3)
    centres = 50 * draw.normal(size=(20, 16))
    codes = np.floor(np.repeat(centres, 256, axis=0) + draw.normal(size=(5120, 16)))
    queries = np.floor(centres + draw.normal(size=(20, 16)))
    found = best.Best(20, 5)
    ids = np.arange(5120)
    products = nearest.compare(queries, np.full(20, -1), nearest.choose_pivots(codes[::50], 32), codes, ids, found)
    assert products < 0.4 * queries.shape[0] * codes.shape[0]
    scores = (queries @ codes.T).astype(int)
    assert found.id.reshape(20, 5).tolist() == [sorted(ids, key=lambda i: (-s[i], i))[:5] for s in scores]


def test_checksums_of_stretches():
    draw = np.random.default_rng(0)
    for n in (0, 1, 511, 512, 513, 70_000):
        data = draw.integers(0, 256, n).astype(np.uint8)
        start = draw.integers(0, n + 1, 50)
        end = np.minimum(start + draw.integers(0, 2 * n + 1, 50), n)
        expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end, strict=True)]
        assert checksums.crc32(checksums.running(data), start, end).tolist() == expected


@pytest.mark.parametrize("shortest, longest", [(1, 1), (1, 3), (2, 2)])
def test_resampling(spark, docs, shortest, longest):
    target = ["tagor vi tagor vi", None, "", prose(500, 60)]
    n_buckets = 50

    def features(text):
        w = words_of(text)
        runs = [" ".join(w[i:i + n]) for n in range(shortest, longest + 1) for i in range(len(w) - n + 1)]
        return [zlib.crc32(r.encode()) % n_buckets for r in runs]

    corpus = [(r.doc_id, r.text) for r in docs.collect()]
    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([text for _, text in corpus], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + n_buckets) / ((s[b] + 1) * (t.total() + n_buckets))))
            for b in range(n_buckets)]
    scored = []
    for i, text in corpus:
        h = int(hashlib.sha256(f"7:{'null' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(text))
        scored.append((i, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                       len(words_of(text)) >= 20))
    able = sorted((x for x in scored if x[4]), key=lambda x: (-x[3], id_order(x[0])))
    drawn = len(able) * 30 // 100
    expected = [(*x[:4], r if r <= drawn else None) for r, x in enumerate(able, 1)] + [(*x[:4], None) for x in scored if not x[4]]
    found = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), 30, shortest, longest,
                                n_buckets, seed=7)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_resampling_of_nothing(docs):
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == docs.count()
