"""The overview of the analyst report in DuckDB SQL."""

from panelkit.plans import questions_sql as answers

_ANSWERS = [
    ("latest_quarter_headline", answers.LATEST_HEADLINE, "first(hpi_index)"),
    ("top_qoq", answers.HIGHEST_QOQ, "arg_min(hpi_qoq_pct, rank)"),
    ("bottom_qoq", answers.LOWEST_QOQ, "arg_min(hpi_qoq_pct, rank)"),
    ("top_yoy", answers.HIGHEST_YOY, "arg_min(hpi_yoy_pct, rank)"),
    ("bottom_yoy", answers.LOWEST_YOY, "arg_min(hpi_yoy_pct, rank)"),
    ("top_volatility", answers.MOST_VOLATILE, "arg_min(qoq_std_8q, rank)"),
    ("tightening_coincidence", answers.COINCIDENCE, "first(COLUMNS('^pct_'))"),
    (
        "rate_growth_correlation",
        answers.RATE_CORRELATION,
        "first(corr_policy_end_vs_hpi_yoy)",
    ),
    ("missing_cpi_rows", answers.ROWS_WITHOUT_CPI, "NULL::DOUBLE"),
]

REPORT_OVERVIEW = " UNION ALL ".join(
    f"""SELECT {number} AS question, '{name}' AS question_name, count(*) AS answer_rows,
               {headline} AS headline FROM ({query})"""
    for number, (name, query, headline) in enumerate(_ANSWERS, 1)
)
