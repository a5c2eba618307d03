"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql, write_text
from tillworks.cli import build_parser, main
from tillworks.jobs import JOBS
from tillworks.plans.reports.departments import department_summary
from tillworks.session import DEFAULT_SETTINGS


@pytest.fixture(autouse=True)
def session_left_as_it_was(spark):
    unset_keys = [key for key in DEFAULT_SETTINGS if spark.conf.get(key, None) is None]
    yield
    for key in unset_keys:
        spark.conf.unset(key)


def test_every_job_has_help_text_and_readme_entry(capsys):
    parser = build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
        assert f"`{job.__name__}`" in readme


def test_save_writes_result_and_fails_if_target_exists(
    spark, odd_shop, tmp_path, capsys
):
    command = ["department_summary", odd_shop, "--save", str(tmp_path / "report")]
    main(command)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")), department_summary, odd_shop
    )
    with pytest.raises(SystemExit, match="1"):
        main(command)
    assert "already exists" in capsys.readouterr().err


def test_job_parameters_are_exposed_as_cli_options(odd_shop, capsys):
    main(["listed_quantity_counts", odd_shop, "--quantities", "6", "404"])
    assert "|6|1|\n|404|0|" in capsys.readouterr().out.replace(" ", "")
    main(["male_students_over", odd_shop, "--age", "500", "--explain"])
    assert "GreaterThan(age,500)" in capsys.readouterr().out


def test_accepts_multiple_input_files(tmp_path, capsys):
    write_text(tmp_path, dict.fromkeys("abc", ["word"]))
    main(["log_word_count", str(tmp_path / "a"), str(tmp_path / "c")])
    assert "|word|2|" in capsys.readouterr().out.replace(" ", "")


def test_database_keyword_resolves_to_configured_database(database, capsys):
    database.execute(
        "CREATE TABLE orders (order_id INT, order_customer_id INT)",
        "INSERT INTO orders VALUES (1, 7), (2, 7)",
    )
    main(["orders_per_customer", "database"])
    assert "|7|2|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "source, message",
    [("database", "TILLWORKS_DB_URL"), ("/no/such/shop", "PATH_NOT_FOUND")],
)
def test_missing_source_exits_with_error_message(capsys, source, message):
    with pytest.raises(SystemExit, match="1"):
        main(["customer_summary", source])
    assert message in capsys.readouterr().err
