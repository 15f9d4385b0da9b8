import corpus_pipeline


def test_one_near_copy_stays_without_or_with_equal_ids(spark):
    words = [" ".join(f"{name}{k}" for k in range(60)) for name in ("a", "b", "c")]
    texts = [(None, words[0]), (None, words[0] + " end"), (5, words[1]), (5, words[1] + " end"), (7, words[2]), (None, words[2] + " end"), (None, ""), (8, "")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    assert sorted((r.text[:1], r.doc_id or 0) for r in kept) == [("", 0), ("", 8), ("a", 0), ("b", 5), ("c", 7)]


def test_stages_keep_columns_and_accept_odd_rows(spark, data_dir, docs, no_docs):
    folder = f"{data_dir}/odd"
    for name, stage in corpus_pipeline.STAGES:
        added = ["token_ids"] if name == "token encoding" else []
        kept = stage(spark, docs, folder)
        assert kept.columns == [*docs.columns, *added], name
        assert {r.doc_id for r in kept.collect()} <= {r.doc_id for r in docs.collect()}, name
        assert stage(spark, no_docs, folder).collect() == [], name


def test_shared_lines_stay_in_one_document(spark):
    line = "this made-up notice stands in every one of these documents"
    rows = [(i, f"own text {i}\n{line}", 0) for i in range(6)] + [(9, None, 0), (10, "", 0)]
    left = corpus_pipeline.lines_once(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").collect()
    assert {r.doc_id: r.text for r in left} == {i: f"own text {i}" for i in range(5)} | {5: f"own text 5\n{line}", 9: "", 10: ""}
    assert all(r.n_chars == len(r.text) for r in left)


def test_whole_run_gives_encoded_documents(spark, data_dir, tokenizer_file):
    from delaylake.llm import bpe

    folder = f"{data_dir}/sf0.001"
    given = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    found = corpus_pipeline.run(spark, folder)
    back = found.withColumn("back", bpe.decoder(spark, tokenizer_file)("token_ids"))
    assert back.where("back != text").isEmpty()
    ids = [r.doc_id for r in found.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) > len(given) // 3 and set(ids) < given
