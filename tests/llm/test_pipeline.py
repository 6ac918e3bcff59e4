import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch_dir):
    pick = random.Random(1)
    vocabulary = ["".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(3000)]

    def prose(n):
        return " ".join(pick.choice(vocabulary) for _ in range(n))

    passage, item = prose(60), prose(30)
    texts = {k: prose(120) for k in range(400)}
    toxic = set(range(0, 400, 5))
    for k in toxic:  # insults made up for the test
        texts[k] = f"{prose(20)} zork blag zork vrump {prose(40)}"
    texts[401], texts[402] = texts[1] + " more", texts[1]
    texts[403], texts[404] = f"{passage}\n{prose(70)}", f"{prose(70)}\n{passage}"
    texts[405] = f"{prose(50)} {item} {prose(50)}"
    texts[406], texts[407] = None, ""
    rows = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, left = corpus_pipeline.read(spark, scratch_dir, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, scratch_dir), name)
        assert docs.columns == columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(texts) - toxic
    assert set(left["toxicity"]) == clean
    assert set(left["near_duplicates"]) == clean - {401, 402}
    assert set(left["repeated_passages"]) == set(left["near_duplicates"])
    assert passage in left["repeated_passages"][403] and left["repeated_passages"][404] == texts[404].split("\n")[0]
    assert set(left["benchmark_leaks"]) == set(left["repeated_passages"]) - {405}

    words: dict[str, int] = {}
    for k, text in left["benchmark_leaks"].items():
        words[f"s{k % 3}"] = words.get(f"s{k % 3}", 0) + len((text or "").split())
    taken = {r.source: r.words for r in corpus_pipeline.run(spark, scratch_dir).groupBy("source").agg({"taken": "sum"}).toDF("source", "words").collect()}
    assert abs(sum(taken.values()) - 1.5 * sum(words.values())) < 400 and taken["s0"] > taken["s2"] > taken["s1"]
