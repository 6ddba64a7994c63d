"""All stages of the corpus pipeline on documents made up here."""

import random

import corpus_pipeline
from engagekit.settings import new_output_dir


def test_stages_keep_clean_documents_and_drop_the_others(spark):
    draw = random.Random(41)
    vocabulary = {lang: ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(400)]
                  for lang, letters in (("en", "abcdefghijklm"), ("de", "nopqrstuvwxyz"))}

    def lines(lang, count=6):
        return [" ".join(draw.choices(vocabulary[lang], k=12)) for _ in range(count)]

    item = " ".join(lines("en", 4))
    rows = [(i, "\n".join([*lines("en" if i % 2 else "de"), "subscribe to our weekly letter now"]), "en" if i % 2 else "de")
            for i in range(60)]
    clean = {i for i, *_ in rows}
    rows += [rows[3], (100, rows[5][1], "en"), (101, None, None), (102, "12 34 56", None), (103, "", "en"),
             (104, "\n".join([*lines("en"), item, *lines("en")]), "en")]
    folder = new_output_dir(spark, "pipeline-test")
    # No column n_chars, one row twice, one copy under another id.
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in found) == sorted(clean)
    assert all(row.n_tokens == len(row.token_ids) > 60 for row in found)
