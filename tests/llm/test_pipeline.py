import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_them(spark, documents):
    prose = lambda seed: " ".join(f"word{(i * seed) % 997}" for i in range(120))
    rows = [(i, prose(i + 2), "en", f"s{i % 3}", 1) for i in range(40)]
    rows += [(100, prose(2), "en", "s0", 1), (101, prose(3) + " end", "en", "s0", 1), (102, None, None, None, None), (103, "12 34", "en", "s1", 1)]
    docs, kept = documents(rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(40))
    assert kept == [clean | {100, 101}, clean | {101}, clean, clean, clean]


def test_one_of_each_group_of_near_copies_stays_whatever_its_id(spark, documents):
    prose = lambda seed: " ".join(f"word{(i * seed) % 997}" for i in range(120))
    rows = [(1, prose(2)), (None, prose(2) + " end"), (None, prose(3)),
            (7, prose(4)), (7, prose(5)), (6, prose(4) + " end"),
            (None, prose(6)), (None, prose(6) + " end"), (8, prose(7)), (8, prose(7) + " end")]
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in corpus_pipeline.drop_near_copies(spark, documents(rows), "").collect()]
    assert sorted(kept, key=repr) == sorted([(1, prose(2)), (None, prose(3)), (6, prose(4)), (7, prose(5)),
                                             (None, prose(6)), (8, prose(7))], key=repr)


def test_texts_with_letters_stay_when_no_language_is_labelled(spark, documents):
    docs = documents([(1, "some words"), (2, "été"), (3, "日本語"), (4, "12 34 !?"), (5, ""), (6, None), (None, "a")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, None}


def test_stages_take_empty_tables_and_columns_of_any_name(spark, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), "").collect() == []
    docs = documents([(1, "some words"), (2, "other words"), (3, "other words")]).selectExpr("*", "doc_id * 10 AS row_no")
    assert sorted((r.doc_id, r.row_no) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [(1, 10), (2, 20)]
