from cratedigger.schemas import STAGED_FEEDBACK, _struct
from cratedigger.sources.storage import (
    SnapshotTable,
    infer_schema,
    load_by_name,
    load_files_by_name,
    new_run_dir,
)


def test_load_by_name_matches_case_and_sets_aside_bad_rows(spark):
    src = spark.createDataFrame([("u1", "31", "x"), ("u2", "abc", "y")], "USER_ID string, Age string, extra string")
    loaded, rejected = load_by_name(spark, src, STAGED_FEEDBACK)
    assert loaded.columns == STAGED_FEEDBACK.fieldNames()
    assert [(r["user_id"], r["age"]) for r in loaded.collect()] == [("u1", 31)]
    assert [(r["Age"], r["failed_columns"]) for r in rejected.collect()] == [("abc", ["age"])]


def test_load_by_name_rejects_numbers_that_would_change(spark):
    src = spark.createDataFrame([("a", 33.7), ("b", 33.0), ("c", None)], "user_id string, age double")
    loaded, rejected = load_by_name(spark, src, STAGED_FEEDBACK)
    assert sorted((r["user_id"], r["age"]) for r in loaded.collect()) == [("b", 33), ("c", None)]
    assert [(r["user_id"], r["age"]) for r in rejected.collect()] == [("a", 33.7)]


def test_file_load_takes_matching_names_and_passes_over_damaged_files(spark, tmp_path):
    spark.createDataFrame([("u1", "31")], "USER_ID string, AGE string").coalesce(1).write.parquet(f"{tmp_path}/in/b1")
    # A file made up for the test: it only ends like a Parquet file.
    (tmp_path / "in" / "b1" / "z-damaged.parquet").write_bytes(b"no parquet inside, but long enough to have a footer PAR1")
    (tmp_path / "in" / "notes.txt").write_text("not to be read")
    loaded, rejected, files = load_files_by_name(spark, f"{tmp_path}/in", STAGED_FEEDBACK)
    assert [(r["user_id"], r["age"]) for r in loaded.collect()] == [("u1", 31)]
    assert rejected.count() == 0
    assert sorted(tuple(r)[1:] for r in files.collect()) == [(0, 0, True), (1, 0, False)]


def test_files_of_different_layouts_load_together(spark, tmp_path):
    parts = {
        "text": ([("u1", "31", "x"), ("u2", "old", "y")], "USER_ID string, AGE string, extra string"),
        "number": ([("u3", 33.0), ("u4", 33.5)], "user_id string, age double"),
        "fewer": ([("u5",)], "User_Id string"),
        "list": ([("u6", [1]), ("u7", None)], "user_id string, age array<int>"),
        "none": ([], "user_id string, age bigint"),
    }
    for name, (rows, columns) in parts.items():
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
    loaded, rejected, files = load_files_by_name(spark, f"{tmp_path}/in", STAGED_FEEDBACK)
    assert loaded.schema.names == STAGED_FEEDBACK.names
    assert sorted((r["user_id"], r["age"]) for r in loaded.collect()) == [("u1", 31), ("u3", 33), ("u5", None), ("u7", None)]
    # Files that agree on types are read together, under the name that one of them has.
    assert sorted((r["row"].lower(), r["failed_columns"]) for r in rejected.collect()) == [
        ('{"user_id":"u2","age":"old","extra":"y"}', ["age"]), ('{"user_id":"u4","age":33.5}', ["age"]), ('{"user_id":"u6","age":[1]}', ["age"]),
    ]
    counts = {r["file_name"].split("/")[-2]: (r["loaded_rows"], r["rejected_rows"], r["damaged"]) for r in files.where("loaded_rows + rejected_rows > 0").collect()}
    assert counts == {"text": (1, 1, False), "number": (1, 1, False), "fewer": (1, 0, False), "list": (1, 1, False)}


def test_infer_schema_reports_stored_order(spark, small_dir):
    rows = infer_schema(spark, f"{small_dir}/feedback_logs.parquet").collect()
    assert rows[0]["position"] == 1 and rows[0]["column_name"] == "username" and rows[0]["data_type"] == "string"
    assert {r["column_name"]: r["data_type"] for r in rows}["session_duration"] == "bigint"


def test_snapshots_never_overwrite_the_one_read(spark):
    schema = _struct("k string, v bigint")
    table = SnapshotTable(spark, new_run_dir(spark, "snap"), schema)
    table.write(spark.createDataFrame([("a", 1)], schema))
    current = table.read()
    table.write(current.withColumn("v", current["v"] + 1))
    assert [tuple(r) for r in table.read().collect()] == [("a", 2)]
    assert len(table.versions()) == 2


def test_release_ids_from_csv(spark):
    from cratedigger.sources.storage import read_release_ids_csv

    folder = new_run_dir(spark, "csv")
    spark.createDataFrame([("12",), ("x",), ("7",)], "release_id string").write.option("header", True).csv(folder)
    got = sorted((r[0] is None, r[0]) for r in read_release_ids_csv(spark, folder).collect())
    assert got == [(False, 7), (False, 12), (True, None)]


def test_ensure_table_creates_once(spark):
    from cratedigger.sources.storage import ensure_table

    path = f"{new_run_dir(spark, 'ensure')}/t"
    schema = _struct("k string, batch_id string")
    ensure_table(spark, path, schema, ["batch_id"])
    spark.createDataFrame([("a", "b1")], schema).write.mode("append").partitionBy("batch_id").parquet(path)
    ensure_table(spark, path, schema, ["batch_id"])
    assert spark.read.schema(schema).parquet(path).count() == 1
