"""Exit codes of the command line, and the generic expectations on a column."""

from pyspark.sql import functions as F

from ordermart import __main__ as command_line


def test_failed_checks_give_exit_code_1(spark, monkeypatch, tmp_path, capsys):
    report = lambda *passed: lambda spark, folder: spark.createDataFrame([("c", p) for p in passed], "check string, passed boolean")
    monkeypatch.setattr(command_line, "available_jobs", lambda: {
        "good": report(True, True), "bad": report(True, False), "unknown": report(None), "other": lambda spark, folder: spark.range(1)})
    assert [command_line.main([job, str(tmp_path)]) for job in ("good", "bad", "unknown", "other")] == [0, 1, 1, 0]
