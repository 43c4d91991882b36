from cubeflow.sources.landing import file_lines, landing_file_stream


def test_a_file_is_split_over_tasks_and_keeps_its_line_numbers(spark, tmp_path):
    lines = [f"line {i}" + "\r" * (i % 3 == 0) if i % 7 else "" for i in range(1, 3000)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes("\n".join(lines).encode() + b"\n")
    (tmp_path / "in/b.csv").write_bytes(b"x\n\ny")
    found, tasks = {}, []

    def take(batch, _):
        tasks.append(batch.rdd.getNumPartitions())
        for r in file_lines(batch).collect():
            found.setdefault(r.path.rsplit("/", 1)[1], []).append((r.line_no, r.line))

    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "2000")
    try:
        stream = landing_file_stream(spark, str(tmp_path / "in"), files_per_trigger=2)
        stream.writeStream.foreachBatch(take).option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination(60)
    finally:
        spark.conf.set(name, before)
    assert max(tasks) > 5
    assert sorted(found["a.csv"]) == list(enumerate(lines, 1)) and sorted(found["b.csv"]) == [(1, "x"), (2, ""), (3, "y")]
