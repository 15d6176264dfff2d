"""End-to-end corpus pipeline tests. The corpus, toxic examples and benchmark are synthetic."""

from hashlib import sha256
from pathlib import Path

import corpus_pipeline
from leafledger.llm.queries import read_table
from leafledger.runtime import CHECKPOINT_SETTING, materialize
from tests.llm.corpus import LONG_TEXT, generate_text, write_tables
from tests.support.tables import rows


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 20)
    clean_texts = dict(
        enumerate([*(generate_text(n, 100) for n in range(100)), None, LONG_TEXT])
    )
    removals_by_stage = {
        "toxicity": {
            200 + n: f"{generate_text(-n - 1, 60)} nincompoop" for n in range(30)
        },
        "exact_dedup": {
            300: clean_texts[0],
            301: clean_texts[1].replace(" ", "", 5),
            302: "",
        },
        "jaccard_join": {400: clean_texts[2] + " more", 401: clean_texts[3].upper()},
        "decontamination": {500: f"{generate_text('host', 100)} {benchmark_text}"},
    }
    records = [*clean_texts.items(), (None, "nameless"), (5, clean_texts[5])]
    records += [case for cases in removals_by_stage.values() for case in cases.items()]
    ids, texts = zip(*records)
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "row", "n_words", "n_tokens"], ["own"] * len(ids)
    )
    data_dir = write_tables(
        tmp_path,
        documents={
            "doc_id": ids,
            "text": texts,
            "source": [None] * len(ids),
            **conflicting_columns,
        },
        labels={
            "doc_id": ids,
            "toxic": [int(n in removals_by_stage["toxicity"]) for n in ids],
        },
        benchmark={"item_id": [0], "text": [benchmark_text]},
    )

    docs, remaining_ids = read_table(spark, data_dir, "documents"), set(ids)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, data_dir), name)
        remaining_ids -= set(removals_by_stage[name])
        assert filtered_df.schema == docs.schema
        assert set(rows(filtered_df)) == {
            row for row in rows(docs) if row[0] in remaining_ids
        }
        docs = filtered_df

    expected = [(None, "nameless"), *clean_texts.items()]
    assert rows(corpus_pipeline.run(spark, data_dir), "doc_id", "decoded_sha256") == [
        (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in expected
    ]


def test_empty_corpus_returns_no_rows_and_keeps_only_final_checkpoint(
    spark, empty_corpus
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["bpe_encoding"]
