from terrace.cli import main


def test_list_prints_job_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "dim_school_build                Build the school dimension"
        in capsys.readouterr().out
    )


def test_run_passes_typed_options_and_writes_output(spark, tiny_dir, tmp_path):
    output = str(tmp_path / "result")
    options = [
        "--data-dir",
        tiny_dir,
        "--audit-dates",
        "2020-01-01",
        "--output",
        output,
    ]
    assert main(["run", "school_history_as_of", *options]) == 0
    assert {str(row.as_of_date) for row in spark.read.parquet(output).collect()} == {
        "2020-01-01"
    }


def test_failed_flow_returns_nonzero_exit_code(lake, tmp_path):
    flow_path = tmp_path / "flow.yaml"
    flow_path.write_text(
        "pipeline_name: p\ngroups: [{steps: [{name: s, sql: 'SELECT :value'}]}]"
    )
    command = ["flow", str(flow_path), "--lake-dir", lake.root]
    assert main([*command, "--batch-id", "without"]) == 1
    assert main([*command, "--batch-id", "with", "--variable", "value=a=b"]) == 0
