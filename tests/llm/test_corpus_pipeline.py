import corpus_pipeline


def test_near_duplicates_keep_one_row_of_each_group(spark):
    def text(name):  # made-up words
        return " ".join(f"{name}{k}" for k in range(40))

    rows = [(1, text("a")), (1, text("a")), (2, text("a")), (3, text("b")), (3, text("c")), (4, None),
            (None, text("d")), (None, text("d")), (None, text("e")), (None, text("b"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, text("a")), (3, text("b")), (3, text("c")), (4, None), (None, text("d")), (None, text("e"))], key=str)
