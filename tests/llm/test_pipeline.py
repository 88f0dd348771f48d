import hashlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from casemill.llm import queries
from casemill.llm.frames import store
from casemill.llm.queries_sql import ARCHIVED_PAGES, EXACT_NEIGHBOURS
from tests.llm.support import make_documents_df, make_edge_case_texts
from tests.support import assert_tables_equal, rows

TABLES = ("documents", "labels", "pages", "embeddings")

SCHEMAS = {
    queries.language_mix: "doc_id n_rows n_tokens posteriors rate copies",
    queries.approximate_neighbours: "query_id rank vec_id score",
    queries.archive_pages: "page_id payload_bytes payload_digest record_type refers_to",
    queries.paragraph_dedup: "doc_id text n_removed n_spans",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.suffix_dedup: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.toxicity_scores: "doc_id held_out score predicted threshold rejected",
    queries.simhash_groups: "doc_id fingerprint component_id",
    queries.exact_neighbours: "query_id rank vec_id score",
    queries.token_digests: "doc_id n_tokens ids_sha256 decoded_sha256",
    corpus_pipeline.run: "doc_id token_ids n_tokens",
}


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert result_df.columns == SCHEMAS[query].split()
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archive_pages, ARCHIVED_PAGES),
        (queries.exact_neighbours, EXACT_NEIGHBOURS),
    ],
    ids=["archive_pages", "exact_neighbours"],
)
def test_queries_match_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_tables_equal(query(spark, sample_dir), pa.table(conn.sql(statement)))


def test_token_digests_match_sha256_of_token_ids_and_text(spark, sample_dir):
    doc_ids, texts = zip(
        *rows(queries.read_documents(spark, sample_dir), "doc_id", "text"), strict=True
    )
    encoded = [text.encode() for text in texts]
    expected = []
    for doc_id, data, token_ids in zip(
        doc_ids,
        encoded,
        queries.load_tokenizer().encode(encoded).to_pylist(),
        strict=True,
    ):
        serialized_ids = ",".join(map(str, token_ids)).encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                hashlib.sha256(serialized_ids).hexdigest(),
                hashlib.sha256(data).hexdigest(),
            )
        )
    assert rows(queries.token_digests(spark, sample_dir)) == expected


def test_each_stage_processes_previous_stage_output(spark, large_dir):
    labelled_df = queries.read_documents(spark, large_dir).join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    clean_df = labelled_df.filter(
        "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars BETWEEN 2000 AND 3000"
    )
    first, second = (
        row.text.replace("\n", " ") for row in clean_df.orderBy("doc_id").take(2)
    )
    passage = " ".join(first.split()[20:80])
    # The insult is synthetic test data.
    input_rows = [
        (1, first),
        (2, f"{second} you stupid idiot"),
        (3, first),
        (4, f"{second} {passage} end"),
    ]
    docs_df = make_documents_df(spark, input_rows + make_edge_case_texts())
    stage_outputs = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage_outputs[name] = store(stage(spark, docs_df, large_dir))

    assert rows(stage_outputs["toxicity"].filter("doc_id < 9"), "doc_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert rows(stage_outputs["simhash_dedup"].filter("doc_id < 9"), "doc_id") == [
        (1,),
        (4,),
    ]
    deduped_rows = rows(
        stage_outputs["substring_dedup"].filter("doc_id < 9"),
        "doc_id",
        "text",
        "n_chars",
    )
    assert deduped_rows == [
        (1, first, len(first)),
        (4, f"{second} end", len(second) + 4),
    ]
    assert rows(docs_df, "doc_id") == rows(stage_outputs["mixing"], "doc_id") != []
    decoded_texts = (
        queries.load_tokenizer()
        .decode(docs_df.toArrow()["token_ids"].combine_chunks())
        .to_pylist()
    )
    assert sorted(decoded_texts) == sorted(
        (text or "").encode() for (text,) in rows(stage_outputs["mixing"], "text")
    )
