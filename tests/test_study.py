from dataclasses import replace
from pathlib import Path

import pytest

from candlework.plans.clean import run_cleaning
from candlework.plans.stages import StageTracker, Stage
from candlework.plans.study import STAGE_NAMES, Study
from candlework.queries.study import END_TO_END_RUN_SQL
from candlework.sources.tables import UnreadableTableError, read_landed
from tests.builders import nth_day, frame, make_raw_bar, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql

STAGES = ["universe", "raw", "exploration", "cleaned", "features", "report"]


def make_marker_stage(
    output_dir: Path, name: str, settings: object = None, fails: bool = False
) -> Stage:
    def write_success_marker() -> list[str]:
        (output_dir / name).mkdir(exist_ok=True)
        (output_dir / name / "_SUCCESS").touch()
        if fails:
            raise InterruptedError
        return [name]

    return Stage(name, write_success_marker, settings)


@pytest.fixture
def finished(spark, tmp_path) -> tuple[StageTracker, list[Stage]]:
    tracker = StageTracker(spark, str(tmp_path))
    stages = [make_marker_stage(tmp_path, name) for name in "abc"]
    assert tracker.run(stages, resume=True) == ["a", "b", "c"]
    return tracker, stages


def test_completed_stages_are_skipped_only_on_resume(finished):
    tracker, stages = finished
    assert tracker.run(stages, resume=True) == []
    assert tracker.run(stages) == ["a", "b", "c"]


def test_missing_success_marker_reruns_stage_and_downstream_stages(finished, tmp_path):
    tracker, stages = finished
    (tmp_path / "b" / "_SUCCESS").unlink()
    assert tracker.run(stages, resume=True) == ["b", "c"]


def test_stage_interrupted_between_outputs_is_incomplete(finished, tmp_path):
    tracker, (stage_a, stage_b, stage_c) = finished
    with pytest.raises(InterruptedError):
        tracker.run(
            [
                stage_a,
                make_marker_stage(tmp_path, "b", settings="new", fails=True),
                stage_c,
            ],
            resume=True,
        )
    with pytest.raises(UnreadableTableError, match="has not finished"):
        tracker.outputs_of("b")
    assert tracker.run([stage_a, stage_b, stage_c], resume=True) == ["b", "c"]


def test_rerunning_upstream_stage_invalidates_downstream_outputs(finished):
    tracker, stages = finished
    assert tracker.run(stages, stop_after="a") == ["a"]
    assert tracker.run(stages, resume=True) == ["b", "c"]
    with pytest.raises(ValueError, match="no stage 'z'"):
        tracker.run(stages, stop_after="z")


def test_resume_after_cleaning_does_not_rewrite_completed_tables(spark, tmp_path):
    def get_file_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for name in ("raw", "cleaned")
            for path in (tmp_path / name).iterdir()
        }

    raw_df = frame(
        spark,
        "raw_bars",
        [
            make_raw_bar(i, "A", nth_day(i), close)
            for i, close in enumerate([5, 6, "-", 7, 9])
        ],
    )
    study = Study(spark, str(tmp_path))
    assert study.build_tables(raw_df, stop_after="cleaned") == ["raw", "cleaned"]
    mtimes_before = get_file_mtimes()
    assert study.build_tables(raw_df, resume=True) == ["features"]
    assert get_file_mtimes() == mtimes_before
    assert collect_sorted_rows(study.row_counts()) == [
        ("cleaned", 4),
        ("features", 2),
        ("raw", 5),
    ]


def test_study_cleaning_matches_standalone_cleaning_job(spark, odd_dir, tmp_path):
    listing_df, klines_df = (
        read_landed(spark, odd_dir, name)
        for name in ("listing_payloads", "kline_payloads")
    )
    study = Study(spark, str(tmp_path / "study"))
    study.run(listing_df, klines_df, stop_after="cleaned")
    standalone_result = run_cleaning(
        spark, study.path("raw"), str(tmp_path / "cleaned"), str(tmp_path / "report")
    )
    assert standalone_result.rows_written
    assert_same_rows(
        study.table("cleaned").drop("row_id"),
        standalone_result.cleaned.drop("row_id").toArrow(),
    )


def test_study_can_be_rerun_in_place(spark, sample_dir, tmp_path):
    listing_df, klines_df = (
        read_landed(spark, sample_dir, name)
        for name in ("listing_payloads", "kline_payloads")
    )
    expected = run_sql(END_TO_END_RUN_SQL, sample_dir)
    study = Study(spark, str(tmp_path))
    for _ in range(2):
        assert study.run(listing_df, klines_df) == STAGES == list(STAGE_NAMES)
        assert_same_rows(
            study.table("report/ranking").select(*expected.column_names), expected
        )
    assert len(study.table("features").columns) == 19
    assert (
        study.table("ingest_status").count() == study.table("universe").count() == 200
    )

    assert replace(study, leaders=3).run(listing_df, klines_df, resume=True) == [
        "features",
        "report",
    ]
    assert study.table("report/ranking").count() == 3

    study.run(listing_df, klines_df.limit(0))
    assert collect_sorted_rows(study.row_counts()) == [
        ("cleaned", 0),
        ("features", 0),
        ("raw", 0),
    ]
