"""Empty tables, clashing column names, broken runs and odd pages."""

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mise.llm import html_text, language, mixing, sampling, secret_scan, token_files, toxicity


def test_samples_are_drawn_from_classes_of_any_size(spark):
    for rows in (1, 4000, 4001, 10**10, 10**13):
        share = (sampling.highest_draw(rows, 4000) + 1) / 2**63
        assert share == pytest.approx(min(1, 4000 / rows))
    frame = spark.range(20000).withColumn("kind", F.when(F.col("id") < 100, "few").otherwise("many"))
    drawn = frame.where(sampling.in_sample(F.col("kind"), {"few": 100, "many": 19900}, 1000, F.col("id"))).groupBy("kind").count()
    found = {r["kind"]: r["count"] for r in drawn.collect()}
    assert found["few"] == 100 and 850 < found["many"] < 1150


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "id int, text string, lang string")
    for rows in (docs, docs.limit(0)):
        assert language.learn_languages(rows, "id", "text", "lang") is None
    assert {tuple(r) for r in language.identify(docs, "id", "text", None).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    labels = spark.createDataFrame([(1, 0)], "id int, toxic int")
    for rows in (labels, labels.limit(0)):
        model = toxicity.learn_severity(docs, "id", "text", rows, "id", "toxic")
        scored = toxicity.score_severity(docs, "id", "text", model).collect()
        assert [r.id for r in scored] == [1, 2] and all(r.severity < 1e-9 and r.grade == 0 and not r.toxic for r in scored)
        assert toxicity.score_severity(docs.limit(0), "id", "text", model).collect() == []


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, f"some words {i}", "a" if i % 2 else "b", f"l{i}", f"p{i}", i, i) for i in range(40)]
    frame = spark.createDataFrame(rows, "id int, text string, source string, leaf string, place string, tokens int, mix_tokens int")
    found = mixing.mix(frame, "id", "text", {"source": F.col("source")}, {}, 1.0)
    assert found.columns == ["id", "text", "source", "leaf", "place", "tokens", "mix_epoch", "mix_tokens", "mix_leaf"]
    assert {tuple(r)[:6] for r in found.collect()} == {r[:6] for r in rows}
    assert mixing.mix(frame.limit(0), "id", "text", {"source": F.col("source")}, {}, 1.0).collect() == []


def test_a_failed_scan_does_not_block_the_ledger(spark, tmp_path):
    # A made-up credential.
    frame = spark.createDataFrame([(1, "token = abcdefghijklmno")], "path int, text string")
    (tmp_path / "ledger" / "run-broken").mkdir(parents=True)
    for _ in range(2):
        found = secret_scan.secrets_by_path(frame, "path", "text", str(tmp_path / "ledger")).collect()
        assert [len(r.spans) for r in found] == [1]
    assert secret_scan.read_ledger(spark, str(tmp_path / "ledger")).count() == 1


STORY = "It was a long day by the river, and nobody had thought of bringing anything to eat. " * 3


def test_an_article_keeps_its_own_header():
    page = f"<body><header><p>Site name</p></header><article><header><h1>Title</h1><p>Lead</p></header><p>{STORY}</p></article></body>"
    assert html_text.main_text(page) == f"Title\nLead\n{STORY.strip()}"


@pytest.mark.parametrize("named", ['class="sidebar"', 'class="comment"', 'class="big related"', 'id="comments"', 'id="Sidebar"'])
def test_an_article_loses_sidebars_and_comments(named):
    page = f"<article><h1>Title</h1><p>{STORY}</p><div {named}><p>{STORY}</p></div><h2 id='related'>Related</h2><p>End.</p></article>"
    assert html_text.main_text(page) == f"Title\n{STORY.strip()}\nRelated\nEnd."


def test_deeply_nested_pages_take_little_time():
    start = time.process_time()
    text = html_text.main_text("<article>" + "".join(f"<div>word {i:05} </span>" for i in range(16000)))
    assert len(text.split("\n")) == 16000 and time.process_time() - start < 2


def test_pipeline_passes_on_what_each_stage_keeps(spark, tmp_path):
    words = "the river was wide and cold when we came to the old stone bridge near town".split()

    def prose(seed, size=80):
        return " ".join(words[(i * i * seed + i + seed) % len(words)] + str((seed * 31 + i * i) % 97) for i in range(size))

    leaked = prose(999, 40)
    texts = [prose(i) for i in range(1, 31)]
    rows = [(i, t, "en" if i % 7 else None, f"src{i % 9}", len(t)) for i, t in enumerate(texts)]
    # A copy, a text without a letter, one without text, and one with a benchmark item inside.
    rows += [(100, texts[3], "en", "src1", 1), (101, "12 34 %", "en", "src1", 7), (102, None, "en", None, None), (103, f"{prose(77)} {leaked} {prose(78)}", "en", "src2", 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == corpus_pipeline.COLUMNS
        left.append({r.doc_id for r in docs.collect()})
    languages, near_duplicates, benchmark, mixed = left
    assert languages == {*range(30), 100, 103} and near_duplicates in (languages - {100}, languages - {3})
    assert benchmark == near_duplicates - {103} and mixed <= benchmark
    index = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in index} == mixed
    stored = token_files.token_digests(spark, index[0].folder)
    assert stored.count() == len(index) and stored.agg(F.sum("n_tokens")).first()[0] == sum(r.n_tokens for r in index)
