import random
from collections import Counter

import corpus_pipeline
from skyledger.llm.corpus import read_table
from tests.llm.builders import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(6)
    texts = [
        *(generate_text(rng, 200) for _ in range(100)),
        generate_text(rng, 30_000),
        None,
    ]
    clean = [(n, text, "en", "big" if n > 9 else None) for n, text in enumerate(texts)]
    # These insults are made up for the test.
    toxic = [
        (n, f"{generate_text(rng, 60)} grobnik flurp", "en", "big")
        for n in range(200, 240)
    ]
    exact_dups = [
        (300, texts[0].replace(" ", "\n")),
        (301, ""),
        clean[1],
        (None, texts[2]),
    ]
    near_dups = [
        (400 + n, replace_random_words(rng, texts[n], 2), "en", "big") for n in range(5)
    ]
    labels = [(row[0], 1, 0) for row in clean] + [(row[0], 1, 1) for row in toxic[:30]]
    data_dir = write_corpus(
        spark, tmp_path, documents=clean + toxic + exact_dups + near_dups, labels=labels
    )

    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    expected_dtypes, id_counts = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        output_df = docs.filter("piece = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            row.doc_id for row in output_df.select("doc_id").collect()
        )

    assert id_counts["toxicity"] == Counter(
        row[0] for row in clean + exact_dups + near_dups
    )
    assert id_counts["exact_dedup"] == Counter(row[0] for row in clean + near_dups)
    assert id_counts["near_dedup"] == Counter(row[0] for row in clean)
    assert [id_counts["mixing"][n] for n in range(10)] == [3] * 10
    assert set(id_counts["mixing"]) < set(id_counts["near_dedup"])
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
