from __future__ import annotations

from types import SimpleNamespace

import pytest

from fitmill.__main__ import find_jobs, main
from fitmill.sources.workspace import Workspace, get_checkpoint_dir


def test_cli_runs_job_with_options(spark, small_tables, out):
    main(["random_row_sample", small_tables, "count=7", "--save", out.path("sample")])
    assert spark.read.parquet(out.path("sample")).count() == 7


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__doc__.splitlines()[0] in help_text for job in find_jobs().values())


@pytest.mark.parametrize(
    "arguments", [["nothing", "."], ["roc_curves", ".", "colour=red"]]
)
def test_cli_rejects_unknown_jobs_and_options(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert " no " in capsys.readouterr().err


def test_workspace_defaults_to_unique_path_under_checkpoint_dir(spark):
    first = Workspace.open(spark)
    second = Workspace.open(spark)
    assert (
        first.root.startswith(spark.conf.get("spark.checkpoint.dir"))
        and first != second
    )


def test_rerun_replaces_output_atomically(spark, out):
    original_df = out.write("ids", spark.range(1))
    with pytest.raises(OSError), out.new_version("ids") as version_dir:
        spark.range(2).write.parquet(f"{version_dir}/part")
        raise OSError("a failure made up for the test")
    assert out.read("ids").count() == out.write_once("ids", spark.range(3)).count() == 1
    out.write("ids", spark.range(4))
    assert (out.read("ids").count(), original_df.count()) == (4, 1)


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
