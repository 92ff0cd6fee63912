import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from halfstar.sources.tables import table_path
from halfstar.storage.versions import iter_committed_versions
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def store(spark, data_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs = with_conflicting_columns(docs, "score kept key fingerprint ids")
    pq.write_table(docs.toArrow(), table_path(data_dir, "documents"))
    return docs.dtypes


def test_each_stage_drops_expected_documents_and_rerun_reuses_outputs(spark, tmp_path):
    footer = generate_text(900, 12)
    first_text = generate_text(0, 300)
    clean_rows = [
        (k, generate_text(k, 300, lang), lang)
        for k, lang in enumerate(["aa", "bb"] * 15)
    ]
    edge_case_rows = [
        (40, None, "aa"),
        (41, "1234 5678", None),
        (50, "### ".join(generate_text(901).split()), "aa"),
        (51, "Ka lo mi.", "aa"),
        (60, f"{generate_text(902)}\n{footer}", "aa"),
        (61, f"{generate_text(903)}\n{footer}!", None),
        (62, f"{clean_rows[2][1]}\n \n{footer}", "aa"),
        (63, f"{clean_rows[4][1]}\n{generate_text(905, 9)}", "aa"),
        *((80 + k, generate_text(80 + k, 300), "aa-XX") for k in range(15)),
        (70, first_text.replace(" ", "\t"), "aa"),
        clean_rows[1],
        (None, generate_text(904, 5000), "aa"),
    ]
    input_dtypes = store(spark, tmp_path, clean_rows + edge_case_rows)
    out_dir = f"{tmp_path}/out"
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), out_dir)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path), out_dir)
    ) == collect_sorted_rows(pieces_df)
    remaining_ids = {row[0] for row in clean_rows + edge_case_rows}
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41}, {50, 51}, {62}, {70}]
    ):
        [version] = iter_committed_versions(spark, f"{out_dir}/{stage_name}")
        docs, remaining_ids = version.read("rows"), remaining_ids - dropped_ids
        assert ({row.doc_id for row in docs.collect()}, docs.dtypes) == (
            remaining_ids,
            input_dtypes,
        )
    assert collect_sorted_rows(
        docs.filter("doc_id IN (1, 61, 63)"), "doc_id", "text", "n_chars"
    ) == [
        (1, clean_rows[1][1], len(clean_rows[1][1])),
        (61, generate_text(903), len(generate_text(903))),
        (63, generate_text(905, 9), len(generate_text(905, 9))),
    ]
    assert {row.doc_id for row in pieces_df.collect()} == remaining_ids


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    store(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
