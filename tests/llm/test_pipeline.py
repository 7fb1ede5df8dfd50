import corpus_pipeline


def test_stages_in_order(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus_dir).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert packed.select("doc_id").distinct().count() == before


def test_near_copies_without_ids_and_repeated_rows(spark, documents):
    one, two, three = ("the harbour opens at dawn", "a violin was left on the train", "seven copper kettles stood there")
    docs = documents([(None, one), (None, two), (5, two), (7, three), (7, three), (7, one + " and closes at night"), (None, None)])
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(None, one), (5, two), (7, three), (7, one + " and closes at night"), (None, None)], key=str)


def test_odd_tables(spark, odd_dir, documents):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    docs = documents([])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0, name


def test_near_copies_leave_no_tables_but_those_still_read(spark, documents, new_tables):
    assert corpus_pipeline.drop_near_copies(spark, documents([(1, "a violin"), (2, "a violin"), (3, "a kettle")]), "").count() == 2
    assert new_tables() == ["near-copies", "numbered-documents"]
