"""End-to-end tests for the corpus pipeline and jobs."""

import inspect
from pathlib import Path
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.support import TextGenerator, expected_pieces, table, write_corpus
from tests.support import to_multiset
from tillworks import llm
from tillworks.cli import build_parser
from tillworks.llm.jobs import JOBS
from tillworks.storage.workspace import materialize

ARCHIVE_JOBS = [job for job in JOBS if "source" in inspect.signature(job).parameters]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator()
    footer = generator.text(40)
    item = generator.text(30)
    clean_rows = [(n, generator.text(120)) for n in range(10, 40)] + [
        (None, generator.text(120))
    ]
    # Each synthetic row must be dropped by one stage. The near-duplicate matches only after footer removal.
    low_quality_rows = [(0, generator.text(200).upper()), (1, None), (2, "")]
    duplicates = [(50, generator.edited(clean_rows[0][1], 1)), clean_rows[20]]
    contaminated_row = (60, f"{generator.text(100)} {generator.edited(item, 2)}")
    raw_rows = [(n, f"{text}\n{footer}") for n, text in clean_rows[:10]] + clean_rows[
        10:
    ]
    rows = [
        (*row, "en", "site")
        for row in (*low_quality_rows, *raw_rows, *duplicates, contaminated_row)
    ]
    archive = write_corpus(tmp_path, documents=rows, benchmark=[(1, item)])

    docs, counts = table(spark, rows), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, archive), name)
        assert docs.dtypes == table(spark, rows).dtypes
        counts.append(docs.count())
    assert counts == [34, 34, 32, 31]
    assert to_multiset(docs.select("doc_id", "text")) == to_multiset(clean_rows)
    packed = corpus_pipeline.run(spark, archive).collect()
    assert to_multiset((*row[:4], crc32(row.ids)) for row in packed) == to_multiset(
        expected_pieces(clean_rows, 4096)
    )


@pytest.mark.parametrize(
    "job", [*ARCHIVE_JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, job):
    target_params = {"target"} & set(inspect.signature(job).parameters)
    result_df = job(
        spark,
        write_corpus(tmp_path),
        **dict.fromkeys(target_params, str(tmp_path / "target")),
    )
    assert result_df.columns and result_df.isEmpty()


def test_every_job_has_help_and_is_in_the_readme(capsys):
    parser = build_parser(JOBS)
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
        assert f"`{job.__name__}`" in readme
