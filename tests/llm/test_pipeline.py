"""The chain of corpus jobs over small made-up tables, and single jobs on odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bidscope.llm import host_trust, text, toxicity
from bidscope.llm.personal_data import pattern_spans

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, word string"


def prose(seed: int, count: int = 80) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choice("abcdefghijklm") for _ in range(5)) for _ in range(count)]


def write_tables(spark, folder, rows, labels, benchmark):
    tables = {
        "documents": spark.createDataFrame([(doc, words, "en", "web", 1, 0.5, "w") for doc, words in rows], DOCUMENTS),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(benchmark, "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_drops_what_it_should(spark, tmp_path):
    question = "Question: " + " ".join(prose(900, 20)) + "? Answer: " + " ".join(prose(901, 12))
    rows = [(doc, " ".join(prose(doc))) for doc in range(60)]
    rows += [(100 + doc, " ".join([*prose(100 + doc), "vilegrub", "filthmonger"])) for doc in range(30)]
    near = prose(5)
    near[40] = "changed"
    rows += [(200, " ".join(near)), (201, " ".join([*prose(201, 30), question, *prose(202, 30)])), (202, ""), (203, None), (7, " ".join(prose(7)))]
    labels = [(doc, 1, int(doc >= 100)) for doc, _ in rows if doc < 120]
    write_tables(spark, tmp_path, rows, labels, [(1, question), (2, None)])
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {row.doc_id for row in found}
    assert set(range(60)) <= kept
    assert not kept & {*range(100, 130), 200, 201}
    assert all(row.n_tokens > 0 for row in found)


def test_pipeline_takes_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_repeated_rows_teach_once(spark):
    rows = [(doc, " ".join([*prose(doc, 10), *(["vilegrub"] if doc % 3 == 0 else [])])) for doc in range(90)]
    labels = spark.createDataFrame([(doc, int(doc % 3 == 0)) for doc in range(90)], "doc_id long, toxic int")
    once = spark.createDataFrame(rows, "doc_id long, text string")
    assert toxicity.train_toxicity(once.union(once.where("doc_id < 30")), labels.union(labels)) == toxicity.train_toxicity(once, labels)


def test_a_task_frees_the_words_of_other_jobs():
    text.word_hashes([b"one", b"two", b"x" * 1000])
    own, other = {"kept": b""}, {"freed": b""}
    text.WORD_CACHES += [own, other]
    try:
        assert len(text._HASHES) >= 2 and b"x" * 1000 not in text._HASHES
        assert list(text.slices(iter([]), own)) == []
        assert own and not other and not text._HASHES
    finally:
        text.WORD_CACHES.remove(other)
        text.WORD_CACHES.remove(own)


def test_equal_votes_do_not_block_a_host(spark):
    urls = ["http://even.com/fr/1", "http://even.com/de/1", "http://even.com/x", "http://bad.com/de/1", "http://bad.com/de/2", "http://bad.com/fr/1", "http://bad.com/x"]
    urls += [f"http://good{number}.com/fr/{number}" for number in range(20)]
    pages = spark.createDataFrame([(number, url, "") for number, url in enumerate(urls)], "page_id long, url string, html string")
    found = {row.page_id: row.verdict for row in host_trust.page_verdicts(pages).collect()}
    assert (found[2], found[6]) == ("allow", "block")


def test_ranks_match_a_plain_pagerank(spark):
    source = random.Random(6)
    links = {(source.randrange(12), source.randrange(12)): source.randrange(1, 4) for _ in range(30)}
    seeds = {0: 2, 3: 1}
    moves, home = np.zeros((12, 12)), np.zeros(12)
    for (start, end), count in links.items():
        moves[start, end] = count
    moves /= np.maximum(moves.sum(axis=1, keepdims=True), 1)
    home[list(seeds)] = [weight / 3 for weight in seeds.values()]
    expected = np.linalg.solve(np.eye(12) - 0.85 * moves.T, 0.15 * home)
    ranks = host_trust.spread(
        spark.createDataFrame([(str(start), str(end), count) for (start, end), count in links.items()], "src string, dst string, links long"),
        spark.createDataFrame([(str(host), weight) for host, weight in seeds.items()], "host string, weight long"),
        tolerance=1e-9,
    )
    found = {int(row.host): row.rank for row in ranks.where(F.col("rank") > 0).collect()}
    assert found == pytest.approx({host: rank for host, rank in enumerate(expected) if rank > 0}, rel=1e-6)


def test_long_runs_of_zeros_are_numbers_too():
    assert [(span.kind, span.start, span.end) for span in pattern_spans("0" * 5000 + "1.0.0.255")] == [("ip", 0, 5009)]
    assert not [span for span in pattern_spans("1" * 5000 + ".1.1.1") if span.kind == "ip"]
