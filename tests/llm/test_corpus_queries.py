"""The corpus jobs over whole tables: columns, types and one row where one is due."""

from __future__ import annotations

import pytest

import corpus_pipeline
from eventflow.llm import queries

PLACES = "ids_crc32:bigint"
COLUMNS = {
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.packed_sequences: f"doc_id:bigint,start:bigint,length:bigint,{PLACES},doc_tokens:bigint,sequence_id:bigint,offset:bigint",
    queries.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.document_token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.stored_token_ids: f"doc_id:bigint,start:bigint,n_tokens:bigint,{PLACES}",
    queries.lexical_matches: "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
    queries.secret_findings: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    corpus_pipeline.run: f"doc_id:bigint,start:bigint,length:bigint,{PLACES},doc_tokens:bigint,sequence_id:bigint,offset:bigint",
}
#: Jobs with a row for each document.
WHOLE = [
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.document_token_counts,
    queries.stored_token_ids,
    queries.secret_findings,
]


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns_and_rows(spark, small_dir, job):
    found = job(spark, small_dir)
    types = {field.name: field.dataType.simpleString() for field in found.schema}
    expected = dict(column.split(":") for column in COLUMNS[job].split(","))
    assert {name: types.get(name) for name in expected} == expected
    rows = found.collect()
    assert rows
    if job in WHOLE:
        docs = [row.doc_id for row in queries.table(spark, small_dir, "documents").select("doc_id").collect()]
        assert sorted(row.doc_id for row in rows) == sorted(docs)
