"""Physical plans: no Python UDF, no cartesian product, pushdown and pruning."""

from __future__ import annotations

import contextlib
import io

import pytest

from lectern.plans import jobs

REPORTS = [
    jobs.course_overview, jobs.course_overview_default_view, jobs.top_courses_by_enrollment,
    jobs.students_per_course, jobs.status_distribution, jobs.active_per_level,
    jobs.courses_per_teacher, jobs.insight_previews, jobs.course_roster, jobs.roster_by_title,
    jobs.student_transcript, jobs.student_enrollments, jobs.course_status_counts,
    jobs.teacher_status_counts, jobs.teacher_status_counts_all, jobs.upcoming_courses,
    jobs.ongoing_courses, jobs.top_completed_courses, jobs.avg_grade_per_course,
    jobs.search_students, jobs.student_search_with_history, jobs.sample_students,
    jobs.teacher_directory, jobs.course_catalog, jobs.course_start_bounds, jobs.student_labels,
    jobs.enrollment_labels, jobs.course_completion_rates, jobs.teacher_grade_summary,
    jobs.enrollment_timeline, jobs.student_course_load, jobs.check_not_null, jobs.check_lengths, jobs.check_primary_keys,
    jobs.check_unique_emails, jobs.check_foreign_keys, jobs.check_rules, jobs.integrity_summary,
    jobs.approx_distinct_students_per_course, jobs.approx_active_students, jobs.table_counts,
    jobs.id_high_water_marks,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_plan_has_no_python_or_cartesian_work(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan, word
    if "Window" in plan and "SinglePartition" in plan:
        # An unpartitioned window is only allowed over a bounded top-k.
        assert "TakeOrderedAndProject" in plan


def test_overview_filters_reach_the_scan_and_columns_are_pruned(spark, sf0001):
    plan = plan_of(jobs.course_overview(spark, sf0001, teacher_id=2, levels=["Beginner"], start_from="2024-01-01"))
    assert "EqualTo(teacher_id,2)" in plan
    assert "EqualTo(level,Beginner)" in plan
    assert "GreaterThanOrEqual(start_date,2024-01-01)" in plan
    assert "ReadSchema: struct<course_id:bigint,status:string>" in plan
    assert "HashAggregate" in plan and "partial_count" in plan


def test_roster_filter_reaches_the_enrollment_scan(spark, sf0001):
    plan = plan_of(jobs.course_roster(spark, sf0001, course_id=7))
    assert "EqualTo(course_id,7)" in plan
