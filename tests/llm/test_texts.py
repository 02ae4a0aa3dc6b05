"""Quality counts, tokens, archives, page texts, URL rules and languages on small invented rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from rentwatch.llm import bpe
from rentwatch.llm.columns import read_table
from rentwatch.llm.jobs import url_verdicts
from rentwatch.llm.language import find_words, fit, identify_languages, training_texts
from rentwatch.llm.main_text import (
    block_features,
    compose_page,
    extract_text,
    main_text,
    page_blocks,
    parse_page,
    train_trees,
)
from rentwatch.llm.quality import COUNTS, THRESHOLD, drop_low_quality, judge_quality, trusted_documents
from rentwatch.llm.url_rules import judge_urls
from rentwatch.llm.warc import plan_records, read_records, write_archives
from rentwatch.sources.stores import store_uri
from tests.conftest import data_root

TEXTS = [
    None,
    "",
    " \t\n ",
    "one two three one two three one",
    "a b c\nx # $\na b c\n\n\na b c d",
    "é\u00a0è | ü " * 40,
    "same " * 5000,
    " ".join(f"word{i % 90}" for i in range(400)),
]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, words string")


def test_quality_counts_match_plain_counting(spark):
    docs, target = documents(spark, TEXTS), spark.range(0).toDF("doc_id")
    found = {r.doc_id: r for r in judge_quality(docs, target).collect()}
    assert {i: tuple(found[i][c] for c in COUNTS) for i in found} == {i: counted(t) for i, t in enumerate(TEXTS)}
    assert found[0].base_failed and found[6].base_failed


def test_windows_that_differ_in_their_middle_word_are_no_repeats(spark):
    text = " ".join(f"a w{i} b" for i in range(60_000))
    row = judge_quality(documents(spark, [text]), spark.range(0).toDF("doc_id")).first()
    assert row.n_repeat_words == counted(text)[-1] == 0


def test_quality_rejects_what_trusted_documents_lack(spark):
    rng = random.Random(2)
    clean = [" ".join(f"w{rng.randrange(15)}" for _ in range(100)) for _ in range(60)]
    junk = [" ".join(f"@{rng.randrange(15)}@" for _ in range(100)) for _ in range(20)]
    docs = documents(spark, clean + junk)
    left = drop_low_quality(docs, spark.range(0, 50).toDF("doc_id"))
    assert left.columns == docs.columns
    # Junk is rare in the corpus and absent from the target.
    assert {r.doc_id for r in left.collect()} == set(range(60))


@pytest.mark.parametrize("size", [1_000, 10_000])
def test_quality_tells_unseen_labelled_documents_apart_at_any_corpus_size(spark, size):
    tables = str(data_root() / "sf0.1")
    labels = read_table(spark, tables, "labels").filter(F.col("doc_id") < size)
    unseen = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    docs = read_table(spark, tables, "documents").filter(F.col("doc_id") < size)
    judged = judge_quality(docs, trusted_documents(labels.filter(~unseen))).filter("n_words >= 50")
    low = (F.col("score") < THRESHOLD).cast("int")
    good = unseen & (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    found = judged.join(labels, "doc_id").agg(
        F.avg(F.when(F.col("quality") == 0, low)).alias("bad"), F.avg(F.when(good, low)).alias("good")
    )
    shares = found.first()
    assert shares.bad > 0.95 and shares.good < 0.03


def test_tokens_equal_those_of_merging(spark):
    rank_file = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ranks = {token: rank for rank, token in bpe.read_tokens(rank_file).items()}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = TEXTS + ["<|endoftext|>", "日本語" * 50, "a" * 3000]
    texts += ["".join(rng.choice("er th in a tion é | 12 \n".split(" ")) for _ in range(30)) for _ in range(300)]
    ids = documents(spark, texts).select("doc_id", bpe.encode_text(F.col("text"), rank_file).alias("ids"))
    for row in ids.select("doc_id", "ids", bpe.decode_ids(F.col("ids"), rank_file).alias("back")).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_archives_give_back_every_record(spark, scratch):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a/%0A\n", big), (2, None, big), (3, "u", "x"), (4, "u", "x"), (5, "u", None), (None, "u", big)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    index = write_archives(plan_records(table), f"{scratch}/new")
    found = {r.record_key: r for r in read_records(index, f"{scratch}/new").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        "1": ("revisit", "2"), "2": ("response", None), "3": ("response", None), "4": ("response", None),
        "5": ("response", None), None: ("revisit", "2"),
    }
    assert bytes(found["2"].payload).decode() == big and found["1"].payload_bytes == len(big.encode())
    assert found["1"].url == "http://a/%0A\n"
    chosen = read_records(index.filter("url = 'u' and length < 500"), f"{scratch}/new")
    assert {r.record_key for r in chosen.collect()} <= {"3", "4", "5", None}


@pytest.fixture(scope="module")
def trees(spark):
    return train_trees(spark)


def test_article_text_of_unseen_layouts(trees):
    right = total = 0
    for k in range(100):
        html = compose_page(random.Random(f"unseen-{k}"))
        blocks = page_blocks(parse_page(html.replace(" data-keep", ' role="datakeep"')))
        pieces = sorted(p for b in blocks if "datakeep" in b.node.words for p in b.pieces)
        right += extract_text(html, trees) == "\n".join(t for _, t in pieces)
        total += 1
    assert right >= 0.85 * total


def test_blocks_of_long_pages_keep_their_places():
    rows = block_features(page_blocks(parse_page("<p>words</p>" * 500)))
    assert rows[1:, 8].tolist() == [i / 500 for i in range(500)]


def test_broken_and_empty_pages(spark, trees):
    words = "plain words of a long enough article paragraph " * 5
    html = f"<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>{words}<p>{words}<script>x()</script></article>"
    deep = "<div>" * 3000 + words
    rows = spark.createDataFrame([(0, html), (1, None), (2, ""), (3, deep)], "id int, html string")
    texts = {r.id: r.text for r in rows.select("id", main_text(F.col("html"), trees).alias("text")).collect()}
    assert texts[0].split("\n") == ["A & B", words.strip(), words.strip()]
    assert texts[1] == texts[2] == ""
    assert texts[3] == words.strip()


def test_url_rules_listed_and_mined(spark):
    urls = [f"http://spam.shop.example/buy/{i}" for i in range(40)] + [f"http://good.example/read/{i}" for i in range(60)]
    urls += ["HTTPS://Sub.NET/a?b", "x://org/fr/1#t", "x://org", "no scheme", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labels = spark.createDataFrame([(i, i < 40) for i in range(100)], "page_id bigint, bad boolean")
    found = {r.page_id: r for r in judge_urls(pages, labels, [("block", "net/"), ("allow", "org/fr/")]).collect()}
    assert {found[i].verdict for i in range(40)} == {"block"} and {found[i].verdict for i in range(40, 100)} == {"allow"}
    assert (found[100].host, found[100].path, found[100].rule, found[100].verdict) == ("sub.net", "/a", "net/", "block")
    assert (found[101].rule, found[102].rule, found[102].path) == ("org/fr/", None, "")
    assert (found[103].host, found[104].host, found[104].verdict) == ("", "", "allow")


def test_page_labels_come_from_the_document_in_the_url(spark, scratch):
    ends = ["", ".html", "/", "?page=2"]
    urls = [f"http://{'spam' if i < 40 else 'good'}.example/en/{1000 + i}{ends[i % 4]}" for i in range(100)]
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").write.parquet(f"{scratch}/pages.parquet")
    labels = [(1000 + i, int(i >= 40), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    blocked = url_verdicts(spark, scratch).filter("verdict = 'block'").collect()
    assert {r.page_id for r in blocked} == set(range(40))


def test_copies_take_one_place_among_training_texts(spark):
    texts = [f"text {i}" for i in range(10) for _ in range(20)]
    docs = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string")
    assert len(set(training_texts(docs, per_language=5))) == len(training_texts(docs, per_language=5)) == 5


def test_languages_of_held_out_and_odd_texts(spark):
    rng = random.Random(4)
    parts = {"aa": ["ba", "do", "ka"], "bb": ["sch", "ung", "ein"], "cc": ["eau", "oi", "que"]}

    def text(language):
        return " ".join("".join(rng.choices(parts[language], k=rng.randint(1, 4))) for _ in range(60))

    model = fit([(text(x), x) for x in parts for _ in range(15)])
    asked = [(i, text(x), x) for i, x in enumerate("aa bb cc".split() * 10)] + [(90, None, "und"), (91, "12 !", "und")]
    docs = spark.createDataFrame([(i, t) for i, t, _ in asked], "doc_id bigint, text string")
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert {i: found[i].lang_pred for i in found} == {i: x for i, _, x in asked}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_url_words_that_always_come_together_are_mined_as_one(spark):
    path = "/".join(f"w{i}" for i in range(30))
    pages = [(i, f"http://a.example/{path}/{'bad' if i % 2 else 'good'}/{i}") for i in range(200)]
    pages += [(300 + i, f"http://b.example/{'w3/bad' if i % 2 else 'bad'}/x{i}") for i in range(10)]
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(200)], "page_id int, bad boolean")
    judged = judge_urls(spark.createDataFrame(pages, "page_id int, url string"), labels, [])
    assert {r.page_id for r in judged.filter("verdict = 'block'").collect()} == {i for i, u in pages if "bad" in u}


def test_articles_outside_paragraphs_are_found_whole(trees):
    # Invented sentences in layouts that training pages are composed without.
    fog = "Rain fell on the harbour all night and the boats stayed in. By noon the fog had lifted over the pier."
    talk = "The council met on Tuesday to talk about the new bridge. Nobody could say when the work would end."
    menu = '<nav class="menu"><ul><li><a href="/a">Home</a></li><li><a href="/b">About us</a></li></ul></nav>'
    layouts = {
        f"{menu}<div>{fog} {talk}</div>": f"{fog} {talk}",
        f"{menu}<article>{fog}</article><footer>&copy; 2024 Example</footer>": fog,
        f"{menu}<div class='content'>{fog}<br><br>{talk}</div>": f"{fog} {talk}",
        f"<p>{fog}</p>": fog,
        f"{menu}<p>{fog}</p><footer>&copy; 2024 Example</footer>": fog,
        f"{menu}<article><h1>Fog</h1><p>{fog}</p><p>{talk}</p></article>": f"Fog\n{fog}\n{talk}",
        f"{menu}<main><h2>Fog lifts</h2>{fog}<br>{talk}</main>": f"Fog lifts\n{fog} {talk}",
        f"{menu}{'<div>' * 6}<p>{fog}</p><p>{talk}</p>{'</div>' * 6}": f"{fog}\n{talk}",
        f"{fog} {talk}": f"{fog} {talk}",
        f"<article><h1>Fog at noon</h1><p>{fog}</p></article><div class='comments'><p>{talk}</p></div>": f"Fog at noon\n{fog}",
    }
    found = {page: extract_text(f"<html><body>{page}</body></html>", trees) for page in layouts}
    assert found == layouts


def test_stray_end_tags_take_no_search():
    started = time.process_time()
    parse_page("<div>" * 8000 + "</section>" * 100_000)
    assert time.process_time() - started < 5


def test_numerals_are_no_letters_and_archive_folders_have_arrow_names():
    assert find_words("② ½ Ⅷ Été b1c") == ["été", "b", "c"]
    names = {"s3a://b/x": "s3://b/x", "file:/t/x": "file:///t/x", "/t/x": "file:///t/x", "hdfs://n/x": "hdfs://n/x"}
    assert {folder: store_uri(folder) for folder in names} == names


def test_frequent_words_stay_known_among_many_rare_ones(monkeypatch):
    encoder = bpe.Encoder(bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"))
    new = []
    monkeypatch.setattr(encoder, "_encode_bytes", lambda data: new.append(data) or [0])
    encoder.encode("often")
    for start in range(0, 150_000, 10_000):
        encoder.encode(" ".join(map(str, range(start, start + 10_000))))
    encoder.encode("often")
    assert new.count(b"often") == 1
