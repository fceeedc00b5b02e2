"""Test the corpus jobs on the sample tables, and the full pipeline on a corpus seeded with known cases."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from leaktrace.cli import main
from leaktrace.llm import jobs, sql
from leaktrace.llm.documents import read_table
from leaktrace.llm.pieces import decode_documents
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import make_edge_case_rows, prose

SQL_BY_JOB = {
    jobs.embedding_neighbours: sql.EMBEDDING_NEIGHBOURS,
    jobs.exact_duplicate_groups: sql.EXACT_DUPLICATE_GROUPS,
    jobs.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample, job):
    result = job(spark, sample)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_JOB[job])
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


@pytest.mark.parametrize(
    ("job", "label", "hold_out"),
    [(jobs.toxicity_scores, "toxic", (1, 3)), (jobs.quality_scores, "quality", (2, 4))],
    ids=["toxicity", "quality"],
)
def test_held_out_accuracy(spark, large_sample, job, label, hold_out):
    scored_rows = (
        job(spark, large_sample)
        .join(read_table(spark, large_sample, "labels"), "doc_id")
        .collect()
    )
    fold, num_folds = hold_out
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == fold)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (row[label], row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
    ) / confusion_matrix.total() > 0.97
    assert all(
        confusion_matrix[y_true, y_true] > 5 * confusion_matrix[y_true, 1 - y_true]
        for y_true in (0, 1)
    )


def test_sample_page_texts_match_article_element(spark, sample):
    def get_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_rows(read_table(spark, sample, "pages"), "page_id", "html")
    assert_rows_equal(
        jobs.page_texts(spark, sample).select("page_id", "text"),
        [(n, get_article(page)) for n, page in pages],
    )


def test_cli_writes_shard_manifest_entry_per_record(spark, documents, out_dir):
    documents([(1, "é😀"), (2, None)]).write.parquet(f"{out_dir}/documents.parquet")
    main(
        ["document_shards", out_dir, "--shards", "3", "--save", f"{out_dir}/manifest"],
        jobs,
    )
    manifest = spark.read.parquet(f"{out_dir}/manifest").select(
        "doc_id", "size", "text_crc32", "law"
    )
    assert_rows_equal(
        manifest, [(1, 14, zlib.crc32("é😀".encode()), "key"), (2, 8, 0, "key")]
    )


def test_pipeline_applies_every_stage(spark, frame, documents, out_dir):
    # The insults are made up. Source "A" is small and has the highest weight, so its remaining rows are upsampled 3x.
    passage, article = prose(-1, 60), prose(-2, 200)
    cases = {
        1: f"{prose(-3, 40)}\n{passage}",
        2: f"{passage}\n{prose(-4, 40)}",
        3: article,
        4: article,
        5: f"{article} indeed",
        6: f"{prose(-5, 40)} grubnik snarf",
    }
    labelled_rows = [
        (n, prose(n, 40) + " grubnik snarf" * (n % 5 == 0), "z")
        for n in range(100, 400)
    ]
    docs = documents(
        [
            *((n, text, "A") for n, text in cases.items()),
            *labelled_rows,
            *make_edge_case_rows(),
        ]
    )
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{out_dir}/documents.parquet"
    )
    labels = frame(
        [(n, int(n % 5 == 0)) for n, _, _ in labelled_rows], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{out_dir}/labels.parquet")

    texts = collect_rows(
        decode_documents(corpus_pipeline.run(spark, out_dir), jobs.resolve_vocabulary())
    )
    assert_rows_equal(
        [row for row in texts if row[0] in cases],
        [(1, cases[1]), (2, prose(-4, 40)), (3, article)] * 3,
    )
    assert not any("grubnik" in text for _, text in texts)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, sample, name, stage):
    docs = read_table(spark, sample, "documents").limit(0)
    result = stage(spark, docs, sample)
    assert result.count() == 0 and (
        name == "sentencepiece" or result.dtypes == docs.dtypes
    )
