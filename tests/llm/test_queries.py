"""The named queries and the pipeline, on the sample tables, on odd rows and on empty tables."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from candlemill.llm import queries, shared_files
from candlemill.llm.toxicity import calibrate_thresholds
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_multiset,
    make_documents_df,
    unpack_token_ids,
    reference_token_ids,
    generate_text,
)
from tests.support import make_arrow_table, assert_same, get_physical_plan, setting

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
QUERIES = [
    queries.toxicity_scores,
    queries.language_predictions,
    queries.exact_duplicates,
    queries.simhash_components,
    queries.stored_token_ids,
    queries.shuffled_shards,
    queries.packed_pieces,
    queries.sampled_segmentations,
    queries.nearest_vectors,
    queries.archived_pages,
    corpus_pipeline.run,
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def is_held_out(key: int) -> bool:
    return zlib.crc32(str(key).encode()) % 5 == 0


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_an_empty_result(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("name", sorted(queries.sql_definitions()))
def test_queries_equal_their_sql(spark, data_root, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{data_root}/sf0.01/{table}.parquet'"
            )
        expected = connection.sql(queries.sql_definitions()[name]).to_arrow_table()
    assert_same(getattr(queries, name)(spark, f"{data_root}/sf0.01"), expected)


@pytest.mark.parametrize(
    ("query", "prediction", "table", "truth", "accuracy"),
    [
        (queries.toxicity_scores, "predicted", "labels", "toxic", 0.93),
        (queries.language_predictions, "lang_pred", "documents", "lang", 0.95),
    ],
    ids=["toxicity", "language"],
)
def test_models_are_accurate_on_held_out_documents(
    spark, data_root, query, prediction, table, truth, accuracy
):
    known = {
        row["doc_id"]: row[truth]
        for row in pq.read_table(f"{data_root}/sf0.01/{table}.parquet").to_pylist()
    }
    rows = query(spark, f"{data_root}/sf0.01").collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    hits = [
        row[prediction] == known[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in known
    ]
    assert sum(hits) >= accuracy * len(hits) > 0


@pytest.mark.parametrize(
    "name",
    ["stored_token_ids", "exact_duplicates", "nearest_vectors", "archived_pages"],
)
def test_files_of_lost_tasks_change_no_result(
    spark, data_root, monkeypatch, tmp_path, name
):
    query = getattr(queries, name)
    create = shared_files.create

    def create_and_get_lost(path: str):
        if not TaskContext.get().attemptNumber():
            with create(path) as file:
                file.write(b"half a file")
            (tmp_path / "lost").touch()
            raise OSError("The executor is gone.")
        return create(path)

    expected = to_multiset(query(spark, f"{data_root}/sf0.001"))
    monkeypatch.setattr(shared_files, "create", create_and_get_lost)
    assert to_multiset(query(spark, f"{data_root}/sf0.001")) == expected
    assert (tmp_path / "lost").exists()


@pytest.mark.parametrize("query", QUERIES[:-1], ids=lambda query: query.__name__)
def test_large_arrow_types_change_no_result(spark, data_root, query):
    def result() -> Counter:
        return to_multiset(
            query(spark, f"{data_root}/sf0.001").selectExpr("to_json(struct(*))")
        )

    expected = result()
    with setting(spark, "spark.sql.execution.arrow.useLargeVarTypes", "true"):
        assert result() == expected


def test_models_learn_nothing_from_held_out_rows(spark, tmp_path):
    names = ["east" if is_held_out(key) else "north" for key in range(60)]
    folder = write_tables(
        tmp_path,
        documents=[
            (key, generate_text(key, 20, name), name, None, None)
            for key, name in enumerate(names)
        ],
        labels=[(key, 1, int(is_held_out(key))) for key in range(60)],
    )
    assert {
        row.lang_pred for row in queries.language_predictions(spark, folder).collect()
    } == {"north"}
    assert {
        row.predicted for row in queries.toxicity_scores(spark, folder).collect()
    } == {0}


LANGUAGES = list(SYLLABLES)
CLEAN_ROWS = [
    (
        100 + key,
        generate_text(100 + key, 40 + key, LANGUAGES[key % 3]),
        LANGUAGES[key % 3],
    )
    for key in range(90)
]
CLEAN_ROWS += [
    (200, generate_text(200, 3000), "north"),
    (None, generate_text(201), None),
]
# What each filtering stage has to drop. "Grumblewick" stands in for an insult.
DROPPED_ROWS_BY_STAGE = {
    "language_id": [
        (key, text, "north")
        for key, text in EDGE_CASE_ROWS
        if not any(map(str.isalpha, text or ""))
    ],
    "toxicity": [
        (
            300 + key,
            f"{generate_text(300 + key)} grumblewick {generate_text(key, 5)}",
            "north",
        )
        for key in range(40)
    ],
    "exact_dedup": [(1, CLEAN_ROWS[0][1], "north"), CLEAN_ROWS[1], CLEAN_ROWS[-1]],
    "simhash_near_dedup": [(500, generate_text(200, 3000) + " kra", "north")],
}
CORPUS = [
    *CLEAN_ROWS,
    *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows),
]
LABELS = [(row[0], 1, 0) for row in CLEAN_ROWS[:60]] + [
    (row[0], 1, 1) for row in DROPPED_ROWS_BY_STAGE["toxicity"][:20]
]


def test_each_filtering_stage_drops_only_its_own_and_keeps_all_columns(spark, tmp_path):
    folder = write_tables(tmp_path, labels=LABELS)
    left = to_multiset(CORPUS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = make_documents_df(
            spark, left.elements(), "doc_id long, text string, lang string"
        )
        kept, left = stage(spark, documents, folder), left - to_multiset(
            DROPPED_ROWS_BY_STAGE[name]
        )
        assert (
            kept.dtypes == documents.dtypes
            and to_multiset(row[:3] for row in kept.collect()) == left
        )


def test_the_toxicity_stage_calibrates_without_broadcasting_labels_or_shuffling_texts(
    spark, tmp_path, monkeypatch
):
    plans = []

    def calibrate(scored, labels):
        plans.append(get_physical_plan(scored))
        return calibrate_thresholds(scored, labels)

    monkeypatch.setattr(corpus_pipeline, "calibrate_thresholds", calibrate)
    folder = write_tables(
        tmp_path,
        documents=[(*row, "source", None) for row in CLEAN_ROWS],
        labels=LABELS[:60],
    )
    corpus_pipeline.drop_toxic(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_the_pipeline_packs_exactly_the_clean_documents(spark, tmp_path):
    folder = write_tables(
        tmp_path, documents=[(*row, "source", None) for row in CORPUS], labels=LABELS
    )
    pieces = corpus_pipeline.run(spark, folder).collect()
    encoded = [(key, reference_token_ids(text, 0)) for key, text, _ in CLEAN_ROWS]
    expected = [
        (key, at, ids[at : at + 2048])
        for key, ids in encoded
        for at in range(0, len(ids), 2048)
    ]
    assert to_multiset(
        (row.doc_id, row.start, unpack_token_ids(row.ids)) for row in pieces
    ) == to_multiset(expected)
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in pieces)
