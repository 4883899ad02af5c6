"""Tests for the command-line interface."""

import pytest

from halocline import cli
from halocline.loading.store import ProfileStore
from halocline.plans import catalog, indexes
from tests.support import tables
from tests.support.compare import assert_same_rows
from tests.support.netcdf_files import make_profile_file, write


def test_jobs_lists_every_job(capsys):
    cli.main(["jobs"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert job_names == list(catalog.discover_jobs())


def test_jobs_describes_one_job(capsys):
    cli.main(["jobs", "map_sample"])
    assert capsys.readouterr().out.endswith("Options in Python: size, seed\n")


def test_run_saves_job_result(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        ["run", "index_summary", "--tables", awkward, "--save", output_path], spark
    )
    assert_same_rows(
        spark.read.parquet(output_path), indexes.index_summary(spark, awkward)
    )


def test_sync_loads_from_mirror_and_retries_skipped_files(spark, tmp_path, capsys):
    lines = [*tables.INDEX_HEADER, tables.line("a.nc"), tables.line("late.nc")]
    (tmp_path / "full.txt").write_text("\n".join(lines))
    (tmp_path / "a.nc").write_bytes(write(make_profile_file()))
    store_path = str(tmp_path / "store")
    checkpoint_path = str(tmp_path / "checkpoint")
    source_args = ["--global-index", f"{tmp_path}/full.txt", "--root", str(tmp_path)]
    command = [
        "sync",
        *source_args,
        "--store",
        store_path,
        "--checkpoint",
        checkpoint_path,
    ]
    cli.main(command, spark)
    assert "20220601000000" in capsys.readouterr().out
    assert ProfileStore(spark, store_path, checkpoint_path).profiles().count() == 1

    (tmp_path / "late.nc").write_bytes(write(make_profile_file(cycle=2)))
    cli.main([*command, "--retry-skipped"], spark)
    assert ProfileStore(spark, store_path, checkpoint_path).profiles().count() == 2


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("sync --tables t --store s", "--checkpoint"),
        ("sync --store s --checkpoint c", "--tables --global-index is required"),
        (
            "sync --tables t --store s --checkpoint c --mongodb d c",
            cli.DATABASE_URI_ENV_VAR,
        ),
        ("run cycle_gaps --tables t --output o", "writes no tables"),
    ],
)
def test_reports_missing_or_unsupported_options(
    arguments, message, capsys, monkeypatch
):
    monkeypatch.delenv(cli.DATABASE_URI_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert message in capsys.readouterr().err.splitlines()[-1]
