"""Corpus operators against plain Python on small invented texts, odd rows among them."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from colonyframe.llm import (
    decontamination,
    fingerprints,
    groups,
    lines,
    near_duplicates,
    packing,
    page_text,
    quality,
    sentences,
    sharding,
    url_filter,
    words,
)

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "so", "ta", "vi") for b in ("ran", "del", "fis", "gor", "hem", "pul", "é")]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ".", ","]) for _ in range(n))


def edited(text, seed, changes):
    parts, draw = text.split(" "), random.Random(seed)
    for _ in range(changes):
        parts[draw.randrange(len(parts))] = f"new{draw.randrange(99)}"
    return " ".join(parts)


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, exact and near copies, and odd rows; ``n_hit`` and ``score`` clash with added columns."""
    texts = [prose(i, 40 + 7 * i) for i in range(20)]
    texts += [texts[3], texts[3], texts[7].upper(), *(edited(texts[15], i, 1 + i % 5) for i in range(25))]
    texts += [None, "", " \n\t ", "one", "one two", "one", prose(99, 6000), "x" * 50_000]
    rows = [(i, t, "kept", -1.0) for i, t in enumerate(texts)] + [(None, "without an id", None, None), (3, texts[3], "kept", -1.0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_hit string, score double").repartition(3)


def shingles(text):
    parts = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(parts))
    return {tuple(parts[i:i + n]) for i in range(len(parts) - n + 1)} if n else set()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.group_documents(docs, percent=85).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
            assert r.kept == (r.doc_id == r.component_id)


def test_clusters_larger_than_a_block_lose_no_link(spark):
    """A chain, in which every item is linked with its neighbours only, cut into many small blocks."""
    def next_to_each_other(items):
        value = np.array([int(x.as_py()) for x in items])
        root = np.arange(len(value))
        for i in np.argsort(value):
            near = np.flatnonzero(value == value[i] - 1)
            root[i] = root[near[0]] if len(near) else i
        return root

    members = spark.range(60).selectExpr("1L cluster", "id", "1L size", "cast(cast(id as string) as binary) item")
    found = groups.link_clusters(members, next_to_each_other, capacity=20).collect()
    assert {r.id for r in found} == set(range(60))
    assert {r.component for r in found} == {0}


def test_shards_are_even_and_keep_equal_texts_together(docs):
    rows = sharding.byte_shards(docs.where("doc_id is null or doc_id < 48"), 4).collect()
    assert len(rows) == docs.where("doc_id is null or doc_id < 48").count()
    size, slots, together = {}, {}, {}
    for r in rows:
        size[r.shard] = size.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        together.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in together.values())
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in rows)


def test_packed_ids_are_those_of_the_tokenizer(docs):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    more = docs.sparkSession.createDataFrame(
        [(900, "two  spaces\n  and a\t tab \n"), (901, "it's <|endoftext|> here"), (902, " begins with one")], "doc_id bigint, text string")
    both = docs.select("doc_id", "text").where("doc_id is not null").dropDuplicates(["doc_id"]).union(more)
    plain, back = Tokenizer.from_file(file), {}
    for s in packing.pack_documents(both, file).collect():
        assert s.length <= 1024 and s.length & (s.length - 1) == 0
        ids = np.frombuffer(bytes(s.ids), "<u4")
        assert sum(p.length for p in s.pieces) == s.length == len(ids)
        for p in s.pieces:
            back.setdefault(p.doc_id, {})[p.start] = ids[p.offset:p.offset + p.length].tolist()
    for r in both.collect():
        found = [i for _, part in sorted(back[r.doc_id].items()) for i in part]
        assert found == [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]


def test_benchmark_passages(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    inside = " ".join(texts[5].split()[10:30])
    items = spark.createDataFrame([("a", inside), ("b", "one, TWO"), ("c", None), ("d", "..."), ("e", prose(500, 30))],
                                  "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, items).collect()}
    assert found[5].n_hit == 20 and [(p.item_id, p.length) for p in found[5].passages] == [("a", 20)]
    whole = {i for i, t in texts.items() if t == "one two"}
    assert {i for i, r in found.items() if r.n_hit} == {5} | whole
    moved = inside.split()
    moved.insert(6, "extra")
    near = decontamination.find_passages(
        spark.createDataFrame([(1, " ".join(moved[:14]))], "doc_id bigint, text string"), items, slop=1).first()
    assert near.n_hit == 0 and [p.exact for p in near.passages] == [False]


def test_edit_distance_and_shared_segments():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        return row[-1]

    draw = random.Random(1)
    for _ in range(400):
        a = bytes(draw.choice(b"abc") for _ in range(draw.randint(22, 34)))
        b = bytearray(a)
        for _ in range(draw.randint(0, 4)):
            k = draw.randrange(len(b))
            b[k:k + draw.randint(0, 1)] = bytes(draw.choice(b"abc") for _ in range(draw.randint(0, 1)))
        b = bytes(b)
        assert lines.within(a, b, 2) == (distance(a, b) <= 2)
        if distance(a, b) <= 2 and len(b) >= lines.SHORTEST:
            block = next(words.blocks(pa.array([a.decode() + "\n" + b.decode()])))
            _, start, end, _ = lines.split_lines(block)
            line, key = lines.segment_keys(block.data, start, end, 2)
            assert set(key[line == 0]) & set(key[line == 1])


def test_repeated_lines_and_passages(spark):
    notice = "All photos of this page belong to club number 17."
    passage = prose(70, 60) + "."
    own = [prose(i, 30) + "." for i in range(4)]
    rows = [(1, f"{own[0]}\n{notice}\n{passage}"), (2, f"{notice.replace('17', '18')}\n{own[1]}"), (3, f"{own[2]} {passage} {own[3]}"),
            (4, None), (5, ""), (6, "short\nshort\nshort"), (None, notice)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    cut = {r.doc_id: r.text for r in lines.remove_repeated_lines(frame).collect()}
    assert cut[None] == notice  # null comes first
    assert cut == {1: f"{own[0]}\n{passage}", 2: own[1], 3: rows[2][1], 4: None, 5: "", 6: rows[5][1], None: notice}
    copies = frame.withColumn("unit", F.when(F.col("doc_id") < 3, 1).otherwise(F.coalesce("doc_id", F.lit(9))))
    assert {r.doc_id: r.text for r in lines.remove_repeated_lines(copies, together="unit").collect()} == {r[0]: r[1] for r in rows} | {None: ""}
    cut = {r.doc_id: r.text for r in sentences.remove_repeated_passages(frame).collect()}
    assert passage in cut[1] and passage[-80:] not in cut[3]
    assert {k: v for k, v in cut.items() if k != 3} == {k: v for k, v in rows if k != 3}


def test_passages_that_begin_and_end_inside_sentences(spark):
    def plain(seed, n):
        return re.sub("[.,]", "", prose(seed, n))

    passage = f"{plain(1, 25)}. {plain(2, 8)}. {plain(3, 25)}"
    rows = [(1, f"{plain(4, 9)} {passage} {plain(5, 9)}."), (2, f"{plain(6, 9)} {passage} {plain(7, 9)}."), (3, "la " * 200),
            (4, f"{plain(8, 9)} {' '.join(passage.split()[:50])} {plain(9, 9)}."), (5, None)]
    found = {r.doc_id: r.text for r in sentences.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[2].split() == f"{plain(6, 9)} {plain(7, 9)}.".split()
    assert found[3].split() == ["la"] * 51
    assert (found[1], found[4], found[5]) == (rows[0][1], rows[3][1], None)


def test_pipeline_removes_shared_notices_from_short_and_copied_documents(spark):
    """Made-up notices make up most of short documents; one document has a near-copy."""
    notices = "\n".join(prose(200 + i, 12) for i in range(3))
    long = prose(300, 200)
    texts = [notices, *(f"{notices}\n{prose(i, 14)}" for i in range(1, 5)), f"{notices}\n{long}", f"{notices}\n{long} end"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars bigint")
    cut = groups.stored(corpus_pipeline.drop_repeated_lines(spark, docs, ""))
    found = {r.doc_id: r.text for r in cut.collect()}
    assert found == {0: notices} | {i: prose(i, 14) for i in range(1, 5)} | {5: long, 6: f"{long} end"}
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.keep_one_of_each(spark, cut, "").collect()}
    assert found == {0: (notices, len(notices)), 5: (long, len(long))} | {i: (prose(i, 14), len(prose(i, 14))) for i in range(1, 5)}


def test_lines_that_differ_in_digits_stay(spark):
    """Made-up readings: each is within two edits of the next, the first and the last are not."""
    readings = [f"Plate reading {i:05d} was taken at noon" for i in range(0, 3000, 7)]
    rows = [(i, f"{prose(i, 12)}\n{line}") for i, line in enumerate(readings)]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    stay = []
    for line in readings:
        if not any(lines.within(x.encode(), line.encode(), 2) for x in stay):
            stay.append(line)
    assert len(stay) > 5
    assert sorted(r.text.split("\n")[1] for r in found if "\n" in r.text.strip("\n")) == stay


def test_lines_meet_only_if_their_letters_are_nearly_the_same():
    """A made-up index: lines that share a part of their text are compared later only if they may be near copies."""
    texts = [f"{prose(i, 6)} and so on" for i in range(40)]
    texts += [texts[3] + "s", texts[3][1:], texts[30].replace("and", "und")]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    end = np.cumsum([len(t.encode()) for t in texts])
    letters = lines._letters(data, np.r_[0, end[:-1]], end).to_pylist()

    def groups_of(most, size):
        rows = [(7, k, x) for k, x in enumerate(letters)] + [(8, 1, letters[1]), (8, 1, letters[1]), (9, 5, letters[3]), (9, 6, letters[40])]
        batches = [pa.RecordBatch.from_pydict(dict(zip(("id", "line", "letters"), map(list, zip(*rows[k:k + size], strict=True)), strict=True)))
                   for k in range(0, len(rows), size)]
        return {frozenset(x) for found in lines._similar(2, most)(iter(batches))
                for x in zip(found.column(0).to_pylist(), found.column(1).to_pylist(), strict=True)}

    for size in (1, 5, 100):
        found = groups_of(5000, size)
        assert {x for edge in found for x in edge} == {3, 40, 41, 30, 42, 5, 6} and len(found) == 4
        everything = groups_of(10, size)
        assert {x for edge in everything for x in edge} == set(range(len(texts)))


def test_lines_of_a_cluster_larger_than_a_block(spark):
    readings = [f"Plate reading {i:04d} was taken".encode() for i in range(0, 4000, 13)]
    rows = [(1, i, len(x), bytearray(x), i, 0, 0) for i, x in enumerate(readings)]
    members = spark.createDataFrame(
        rows, "cluster bigint, id bigint, size bigint, item binary, doc_id bigint, digest bigint, start bigint")
    stay = []
    for i, line in enumerate(readings):
        if not any(lines.within(readings[k], line, 2) for k in stay):
            stay.append(i)
    found = {r.id: r.component for r in lines.near_kept(members, capacity=3000).collect()}
    assert set(range(len(readings))) - set(found) == set(stay)
    assert all(k in stay and lines.within(readings[k], readings[i], 2) for i, k in found.items())


def test_quality_of_unseen_texts(spark, docs):
    rows = [(i, prose(i, 50) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i, 50).split()), i % 2) for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    scored = quality.score(frame.drop("label"), frame.where("doc_id < 80").select("doc_id", "label"))
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored.collect())
    assert {r.score for r in quality.score(docs, frame.where("false")).collect()} == {0.5}
    assert all(0 <= r.score <= 1 for r in quality.score(docs, frame.select("doc_id", "label")).collect())


def test_fingerprints_of_successors(docs):
    anchored = fingerprints.with_anchors(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), F.col("text"), "anchors")
    found = fingerprints.with_next(anchored, "text").select(
        "*", fingerprints.likeness(F.col("anchors"), F.col("anchors")).alias("same")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted((i for i in texts if i is not None), reverse=True)
    after = dict(zip(order, [*order[1:], None], strict=True)) | {None: order[0]}
    assert len(found) == docs.count() and {r.same for r in found} == {1.0}
    assert all(r.next_text == texts[after[r.doc_id]] or r.doc_id == 3 for r in found)


def test_page_text(spark):
    """Made-up pages of one site: a slogan that all repeat is the site's, the rest is told by its elements."""
    page = ("<html><head><title>t</title></head><body><nav><a>Menu {0}</a></nav><div class='slogan'>We love plates</div>"
            "<h1>Plate &amp; {0}</h1><p>First <b>bold</b>\n text {0}<p>Second<br>line {0}</p>"
            "<div id='comments'><p>Nice {0}</p></div><script>var a = '<p>no</p>'</script><footer>Foot {0}</footer>")
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(12)] + [(50, None, None), (51, "x", ""), (52, "y", "<p>loose")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[4] == "Plate & 4\n\nFirst bold text 4\n\nSecond line 4"
    assert (found[50], found[51], found[52]) == ("", "", "loose")


def test_page_text_of_a_large_site(spark):
    """A made-up site dealt over many parts: each page loses the slogan once, and no row is lost or doubled."""
    page = "<body><div class='slogan'>We love plates</div><p>Text {0}"
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(300)]
    rows += [(7, "https://a.example/x", page.format(7)), (None, "https://a.example/x", page.format("z"))]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted(r.text for r in found) == sorted(f"Text {i}" for i in [*range(300), 7, "z"])


def test_page_text_keeps_what_articles_repeat(spark):
    """Made-up recipes, with an article element and without: their headings are the same on every page."""
    page = "<body><div class='slogan'>We eat</div>{1}<h2>Ingredients</h2><p>Salt {0}</p><h2>Method</h2><p>Stir {0}</p>"
    rows = [(i, f"https://{'ab'[i % 2]}.example/x", page.format(i, "<article>" if i % 2 else "")) for i in range(120)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Ingredients\n\nSalt {i}\n\nMethod\n\nStir {i}" for i in range(120)}


def test_page_text_inside_wrappers_with_telling_names():
    """Made-up pages, whose wrappers' names speak of what else is on the page."""
    def text(html):
        branches, blocks = page_text.read_page(html)
        gone = []
        for b in branches:  # as on a page that is alone on its site
            gone.append(b["evidence"] <= page_text.LINKS or b["around"] is not None and gone[b["around"]])
        return [b["text"] for b in blocks if not gone[b["branch"]]]

    assert text("<head><title>t</title></head><body class='no-sidebar'><p>Text") == ["Text"]
    assert text("<body class='sidebar menu'><p>Text<div class='sidebar'>Side</div>") == ["Text"]
    assert text("<div id='content' class='has-menu'><p>Text</p></div>") == ["Text"]
    assert text("<div class='menu page'><p>Menu</p><article><p>Text</p><div class='share'>Share</div></article></div>") == ["Text"]
    assert text("<main class='search'><p>Text</p><div class='comments'><article>Nice</article></div></main>") == ["Text"]
    assert text("<article class='post related'><h1>Head</h1><p>Text</p><footer>Foot</footer></article>") == ["Head", "Text"]
    assert text("<article>Text</article><div class='comments'><article>Nice</article></div>") == ["Text"]
    assert text("<html><head><title>t</title><body><p>Text") == text("<head><title>t</title><p>Text") == ["Text"]


def extracted(spark, pages):
    rows = [(i, "https://site.example/x", html) for i, html in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3))
    return {r.page_id: r.text for r in found.collect()}


def test_page_text_of_a_site_without_telling_names(spark):
    """Made-up pages of plain divisions: menu and imprint repeat, links to other pages vary, the article is what is left."""
    page = ("<body><div class='x1'><div><a href='/'>Start</a> <a href='/all'>All plates</a></div></div>"
            "<div class='x2'><h1>{title}</h1><p>{one}</p><h2>Method</h2><ul><li>{two}</li><li>{three}</li></ul></div>"
            "<div class='x3'><ul><li><a href='/{i}'>{link}</a></li><li><a href='/0'>{title} again</a></li></ul></div>"
            "<div class='x4'><p>All rights are ours.</p></div></body>")
    parts = [{"i": i, "title": prose(i, 3), "one": prose(i + 50, 9 + 5 * i), "two": prose(i + 100, 4), "three": prose(i + 150, 6),
              "link": prose(i + 200, 3)} for i in range(15)]
    assert extracted(spark, [page.format(**p) for p in parts]) == {
        i: "\n\n".join([p["title"], p["one"], "Method", p["two"], p["three"]]) for i, p in enumerate(parts)}


def test_page_text_keeps_chapters_whatever_their_names(spark):
    """Made-up articles with names that only sound like those of other things, and a box that every article has."""
    page = ("<body><article><h1>{0}</h1><section id='related-work'><h2>Related work</h2><p>{1}</p></section>"
            "<table class='share-prices'><tr><td>{2}</td></tr></table><div class='q'>Write to us about this.</div>"
            "<div class='comment-list'><p>{1}</p></div></article></body>")
    rows = [(prose(i, 3), prose(i + 50, 5 + 4 * i), str(100 + i)) for i in range(12)]
    assert extracted(spark, [page.format(*r) for r in rows]) == {
        i: "\n\n".join([r[0], "Related work", r[1], r[2]]) for i, r in enumerate(rows)}
    # an article that stays the same, shown with different adverts
    same = [page.format("Title", "Text", "1").replace("<article>", f"<div class='ad'>{prose(i, 4)}</div><article>") for i in range(40)]
    assert set(extracted(spark, same).values()) == {"Title\n\nRelated work\n\nText\n\n1\n\nWrite to us about this."}


def test_url_rules_and_model(spark):
    urls = ["https://A.Example.org/es/1?x", "http://notexample.org/es/1", "http://example.org", "no scheme", None,
            "http://poker-casino.test/win#a", "http://city-library.test/books"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    rules = [url_filter.Rule("org/", "allow"), url_filter.Rule("example.org/es/", "block")]
    labelled = spark.createDataFrame(url_filter.starter_urls(), "url string, label int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, labelled, rules).collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("notexample.org", "/es/1", "org/", "allow"),
        2: ("example.org", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("poker-casino.test", "/win", None, "block"), 6: ("city-library.test", "/books", None, "allow")}


def test_url_model_on_words_it_has_not_seen(spark):
    """Made-up hosts: the unwanted ones are put together from other syllables, each word occurs once."""
    def word(i):
        draw = random.Random(i)
        return "".join(draw.choice(("zok", "gam", "bli", "xes", "dru") if i % 2 else ("lan", "mer", "tis", "vor", "hun")) for _ in range(4))

    words_ = list(dict.fromkeys(word(i) for i in range(400)))
    rows = [(f"https://www.{w}.example/{i}.html", int(w[:3] in ("zok", "gam", "bli", "xes", "dru"))) for i, w in enumerate(words_)]
    known, new = (spark.createDataFrame(part, "url string, label int") for part in (rows[:200], rows[200:]))
    found = url_filter.judge(new, known, []).select("label", "verdict").collect()
    assert sum((r.verdict == "block") == bool(r.label) for r in found) >= 0.95 * len(found) > 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (near_duplicates.group_documents(none), sharding.byte_shards(none, 3), packing.pack_documents(none, file),
                   decontamination.find_passages(none, items), lines.remove_repeated_lines(none),
                   sentences.remove_repeated_passages(none),
                   page_text.extract_text(none.selectExpr("doc_id page_id", "text url", "text html")), fingerprints.with_next(none, "text"),
                   quality.score(none, none.selectExpr("doc_id", "1 label"))):
        assert result.count() == 0
