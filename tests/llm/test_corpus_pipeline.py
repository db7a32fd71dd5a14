"""Every stage of the corpus pipeline on a small made-up corpus with odd rows."""

import random

import pytest

import corpus_pipeline as P

SECRET = "0123456789abcdef" * 2
ITEM = "which of these small planets turns around its own sun in fewer than ninety earth days exactly"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in ("an", "or", "ile") for c in ("", "ter", "ing", "ow")]

    def text(n):
        return " ".join(draw.choices(words, k=n))

    copied = text(200)
    rows = [(i, text(80) + (" you utter moronface" * 6 if i % 4 == 0 else ""), "en", f"s{i % 3}") for i in range(400)]
    rows += [
        (1001, copied, "en", "s1"), (1002, copied, "en", None), (1003, copied + " end", None, "s1"),
        (1011, f"{text(40)} {ITEM} {text(10)}", "en", "s1"), (1012, f"{text(900)} {ITEM}. {text(9)}", "en", "s1"),
        (1021, f"{text(60)} key {SECRET} {text(3)}", "en", "s2"),
        (1031, None, None, None), (1032, "", None, None), (1033, text(60_000), "en", "s2"),
        (1041, copied[:300], "en", "s0"), (1041, copied[:300], "en", "s0"),
    ]
    # Columns that share their names with those used inside.
    rows = [(*r, len(r[1] or ""), "a", None, "c", 1.0) for r in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, copy string, rest string, score double")
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, docs


def test_toxic_documents_go(spark, corpus):
    path, docs = corpus
    left = P.drop_toxic(spark, docs, path)
    assert left.columns == docs.columns
    assert {r[0] for r in docs.select("doc_id").subtract(left.select("doc_id")).collect()} == set(range(0, 400, 4))


def test_one_of_each_group_stays(spark, corpus):
    path, docs = corpus
    left = P.drop_near_duplicates(spark, docs.filter("doc_id > 1000"), path)
    assert left.columns == docs.columns
    kept = sorted(r[0] for r in left.select("doc_id").collect())
    assert 1001 in kept and not {1002, 1003} & set(kept)
    assert kept.count(1041) == 2 and [k for k in kept if k in (1031, 1032)] == [1031]


def test_benchmark_text_goes(spark, corpus):
    path, docs = corpus
    left = P.drop_benchmark_text(spark, docs, path)
    assert left.columns == docs.columns and left.count() == docs.count() - 1
    rows = {r["doc_id"]: r for r in left.filter("doc_id in (1011, 1012, 1031)").collect()}
    assert set(rows) == {1012, 1031} and "planets" not in rows[1012]["text"]
    assert rows[1012]["n_chars"] == len(rows[1012]["text"]) and rows[1031]["text"] is None


def test_secrets_are_marked(spark, corpus):
    path, docs = corpus
    left = P.redact_secrets(spark, docs, path)
    assert left.columns == docs.columns and left.count() == docs.count()
    text = left.filter("doc_id = 1021").first()["text"]
    assert SECRET not in text and "[SECRET]" in text


def test_whole_run(spark, corpus):
    path, docs = corpus
    out = P.run(spark, path)
    assert out.columns == [*docs.columns, "copy_"]
    ids = {r[0] for r in out.select("doc_id").collect()}
    assert len(ids) > 200 and not ids & {0, 4, 1002, 1003, 1011}


def test_empty_tables(spark, corpus, tmp_path):
    path, docs = corpus
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{path}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert P.run(spark, str(tmp_path)).count() == 0
