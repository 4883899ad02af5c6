from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from halocline.llm.corpus import read_corpus
from halocline.sources.tables import write_table
from tests.llm import samples
from tests.llm.samples import make_documents_df, generate_text
from tests.llm.test_classifiers import make_toxic_text
from tests.llm.test_packing import EOS_TOKEN_ID, encode_text
from tests.support.compare import assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)


def create_corpus_df(spark, documents):
    n_chars = length("text").cast("long")
    metadata_columns = {"lang": when(col("doc_id") < 9000, "en"), "n_chars": n_chars}
    return samples.with_clashing_columns(
        make_documents_df(spark, documents).withColumns(metadata_columns)
    )


def test_each_stage_removes_exactly_its_target_content(spark, tmp_path):
    # Synthetic cases: toxic text, a shared footer, a duplicate, a rewrapped duplicate, a benchmark item.
    footer = generate_text(701, 12)
    essay = generate_text(702, 600)
    benchmark_text = generate_text(703, 40)
    documents = [(n, make_toxic_text(n, 100, 6 * (n % 4 == 0))) for n in range(300)]
    documents += [
        (500, f"{essay}\n{footer}"),
        (501, f"{generate_text(501, 80)}\n{footer} too"),
    ]
    documents += [
        (502, essay),
        (503, f"{essay} {footer}".replace("0 ", "0\n")),
        (504, benchmark_text),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    write_table(
        spark.createDataFrame(labels, "doc_id long, toxic int"), tmp_path, "labels"
    )
    write_table(
        make_documents_df(spark, [(1, benchmark_text)]).toDF("item_id", "text"),
        tmp_path,
        "benchmark",
    )
    docs = write_table(create_corpus_df(spark, documents), tmp_path, "documents")

    expected, expected_dtypes = dict(documents), docs.dtypes
    removed_ids_by_stage = [range(0, 300, 4), [502], [503], [504]]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs = write_table(stage(spark, docs, str(tmp_path)), tmp_path, name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        expected |= {501: generate_text(501, 80)} if name == "line_dedup" else {}
        assert docs.dtypes == expected_dtypes
        rows = [(doc_id, text, len(text)) for doc_id, text in expected.items()]
        assert_same_rows(docs.select("doc_id", "text", "n_chars"), rows)

    token_counts = (
        corpus_pipeline.run_pipeline(spark, str(tmp_path))
        .groupBy("doc_id")
        .agg(F.sum("length"))
    )
    assert_same_rows(
        token_counts,
        [(i, len([*encode_text(text), EOS_TOKEN_ID])) for i, text in expected.items()],
    )


@pytest.mark.parametrize("name, n_rows", list(zip(STAGES, [11, 11, 8, 11, 11])))
def test_edge_case_rows_and_empty_tables(spark, realistic, name, n_rows):
    docs = create_corpus_df(spark, samples.make_edge_case_documents())
    result = STAGES[name](spark, docs, realistic)
    if name == "packing":
        assert result.filter("start = 0").count() == n_rows
    else:
        assert result.count() == n_rows and result.dtypes == docs.dtypes
        samples.assert_columns_preserved(result)
    empty_result = STAGES[name](spark, create_corpus_df(spark, []), realistic)
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []


def test_pipeline_retains_most_of_a_realistic_corpus(spark, realistic):
    n_packed = (
        corpus_pipeline.run_pipeline(spark, realistic)
        .select("doc_id")
        .distinct()
        .count()
    )
    assert 0.7 < n_packed / read_corpus(spark, realistic).count() < 0.9


def test_core_library_does_not_depend_on_llm_package():
    library_dir = Path(corpus_pipeline.__file__).with_name("halocline")
    core_files = set(library_dir.rglob("*.py")) - set(library_dir.glob("llm/*.py"))
    assert core_files and not [
        path for path in core_files if "halocline.llm" in path.read_text()
    ]
