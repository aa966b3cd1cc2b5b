"""Every corpus job and the whole pipeline on a small folder of tables with odd rows, against plain Python."""

import hashlib
import os
import random
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from colonyframe.llm import jobs

WORDS = "plate colony agar growth swab batch light dish lens trace ring edge spot scale frame count".split()


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


ITEMS = {1: prose(900, 20), 2: "short ITEM 7", 3: None, 4: prose(901, 40)}


@pytest.fixture(scope="module")
def texts():
    """Made-up documents, copies and passages of the benchmark among them."""
    long = prose(77, 9000)
    found = [prose(i, 30 + 5 * i) for i in range(30)]
    found += [found[4], found[9] + " end", f"{prose(50, 30)}\n{ITEMS[1]}", f"{prose(51, 400)} {ITEMS[4].upper()}", "say short, item 7!",
              None, "", "\n", "é", "hi", long, "y" * 5000]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """The column ``spans`` bears a name that the jobs use themselves."""
    root = f"{tmp_path_factory.mktemp('run-tables')}"

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")

    write("documents", [(i, t, "en", "web", len(t or ""), "x") for i, t in texts.items()],
          "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string")
    write("benchmark", list(ITEMS.items()), "item_id bigint, text string")
    write("labels", [(i, int(i != 3), 0) for i in range(25)], "doc_id bigint, quality int, toxic int")
    write("pages", [(1, "https://A.example.org/es/2?q", "<article><p>One &amp; two</article>"), (2, None, None), (3, "x", "")],
          "page_id bigint, url string, html string")
    write("embeddings", [(i, [float(i % 7), 1.0 - i % 3], 0) for i in range(120)], "vec_id bigint, embedding array<float>, label int")
    return root


def by_id(rows):
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards(spark, folder, texts):
    found = by_id(jobs.shard_documents(spark, folder).collect())
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert {i: (r.size, r.text_crc32) for i, r in found.items()} == {i: (len(d) + 1, zlib.crc32(d)) for i, d in data.items()}
    slots = {}
    for r in found.values():
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packed_pieces(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    pieces, sequences = {}, {}
    for r in jobs.packed_pieces(spark, folder).collect():
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own)
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *own[r.start:r.start + r.length]))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans, total in [*((p, len(ids[i])) for i, p in pieces.items()), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == total if total else at <= 1024
    assert set(pieces) == set(texts)


def test_contamination(spark, folder, texts):
    def words(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in ITEMS.items():
        w = words(text)
        n = min(13, len(w))
        windows[str(item)] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
    expected = {}
    for i, text in texts.items():
        w, hit, items = words(text), set(), set()
        for item, listed in windows.items():
            for window in listed:
                for k in range(len(w) - len(window) + 1):
                    if tuple(w[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        items.add(item)
        expected[i] = (len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                       bool(hit) and 20 * len(hit) >= len(w))
    found = by_id(jobs.contamination(spark, folder).collect())
    assert {i: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for i, r in found.items()} == expected
    assert sum(e[-1] for e in expected.values()) == 3


def test_groups_and_scores(spark, folder, texts):
    found = by_id(jobs.near_duplicate_groups(spark, folder).collect())
    assert {i: r.component_id for i, r in found.items() if not r.kept} == {30: 4, 31: 9}
    scored = by_id(jobs.quality_scores(spark, folder).collect())
    assert set(scored) == set(texts)
    for i, r in scored.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1


def test_repeats(spark, folder, texts):
    for job in (jobs.without_repeated_lines, jobs.without_repeated_passages):
        found = by_id(job(spark, folder).collect())
        assert found[30].text == "" and found[4].text == texts[4]
        assert all(found[i].text == texts[i] for i in (0, 35, 36, 37, 38, 39, 40))


def test_edited_fingerprints(spark, folder, texts):
    found = by_id(jobs.edited_fingerprints(spark, folder).collect())
    order = sorted(texts, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1
    assert found[30].fingerprint == found[4].fingerprint != found[5].fingerprint
    assert found[29].near_edited > 0.2 > found[29].near_next


def test_pages_vectors_and_searches(spark, folder, texts):
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.url_verdicts(spark, folder).collect()}
    assert verdicts[1] == ("a.example.org", "/es/2", "example.org/es/", "block") and verdicts[2][:3] == verdicts[3][:3] == ("", "", None)
    assert {r.page_id: (r.text, r.n_chars) for r in jobs.page_texts(spark, folder).collect()} == {1: ("One & two", 9), 2: ("", 0), 3: ("", 0)}
    best = {(r.item_id, r.doc_id) for r in jobs.benchmark_matches(spark, folder).where("rank <= 3").collect()}
    assert {(1, 32), (2, 34), (4, 33)} <= best and {item for item, _ in best} == {1, 2, 4}
    assert jobs.nearest_vectors(spark, folder).groupBy("query_id").count().where("count = 5").count() == 3
    drawn = jobs.resampled_documents(spark, folder).where("rank is not null").count()
    assert drawn == sum(len(re.findall(r"[0-9a-z]+", t or "")) >= 20 for t in texts.values()) // 10


def test_pipeline(spark, folder, texts):
    """Copies and copied benchmark items are gone, all other texts are in the sequences once."""
    found = corpus_pipeline.run(spark, folder).select("pieces").collect()
    kept = {p.doc_id for r in found for p in r.pieces}
    clean = {i for i in range(30) if i != 3}
    assert clean <= kept and not kept & {30, 31, 32, 34}
