"""The analyst report: all nine questions answered from one stored mart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from panelkit.concurrency import run_concurrently
from panelkit.plans import mart, questions
from panelkit.sources.warehouse import Warehouse
from panelkit.sources.workspace import Workspace


@dataclass(frozen=True)
class Question:
    """An analyst question: its name, its query on the mart and the SQL aggregate for its headline metric."""

    name: str
    answer: Callable[[DataFrame], DataFrame]
    headline: str


QUESTIONS = (
    Question("latest_quarter_headline", questions.latest_headline, "max(hpi_index)"),
    Question(
        "top_qoq", partial(questions.extreme_qoq, highest=True), "max(hpi_qoq_pct)"
    ),
    Question(
        "bottom_qoq", partial(questions.extreme_qoq, highest=False), "min(hpi_qoq_pct)"
    ),
    Question(
        "top_yoy", partial(questions.extreme_yoy, highest=True), "max(hpi_yoy_pct)"
    ),
    Question(
        "bottom_yoy", partial(questions.extreme_yoy, highest=False), "min(hpi_yoy_pct)"
    ),
    Question("top_volatility", questions.most_volatile, "max(qoq_std_8q)"),
    Question(
        "tightening_coincidence",
        questions.coincidence,
        "max(pct_tightening_quarters_with_negative_qoq)",
    ),
    Question(
        "rate_growth_correlation",
        questions.rate_correlation,
        "max(corr_policy_end_vs_hpi_yoy)",
    ),
    Question("missing_cpi_rows", questions.rows_without_cpi, "double(NULL)"),
)


def answer_all(stored_mart: DataFrame, reports: Warehouse) -> DataFrame:
    """Overwrite each question's result table and return one overview row per question."""

    def write_answer(number: int, question: Question) -> DataFrame:
        return reports.write(question.name, question.answer(stored_mart)).agg(
            lit(number).alias("question"),
            lit(question.name).alias("question_name"),
            count("*").alias("answer_rows"),
            expr(question.headline).alias("headline"),
        )

    jobs = [
        partial(write_answer, number, question)
        for number, question in enumerate(QUESTIONS, 1)
    ]
    return reduce(DataFrame.union, run_concurrently(reports.spark, *jobs))


def analyst_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mart once, store the answer to every analyst question and return an overview."""
    workspace = Workspace(spark, output_dir)
    return answer_all(mart.store(workspace, data_dir), workspace.reports)
