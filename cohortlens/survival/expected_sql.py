"""Reference DuckDB SQL for the survival estimators, used to validate the Spark implementations.

The queries follow the textbook definitions. Each function takes a query that returns one row per
subject, with `time` and a 0/1 `event`.
"""

from collections.abc import Sequence


def _group_keys_sql(by: Sequence[str]) -> str:
    return "".join(f"{name}, " for name in by)


def kaplan_meier_sql(
    subjects_sql: str, by: Sequence[str] = (), also_at: Sequence[int] = ()
) -> str:
    """Return SQL for Kaplan-Meier curves with pointwise 95% confidence intervals."""
    keys = _group_keys_sql(by)
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"""
        WITH subjects AS ({subjects_sql}), counts AS (
            SELECT {keys} time, count(*) FILTER (event = 1) AS events,
                   count(*) FILTER (event = 0) AS censored,
                   sum(count(event)) OVER ({partition_clause} ORDER BY time DESC)::BIGINT AS at_risk
            FROM (
                SELECT {keys} time, event FROM subjects
                UNION ALL SELECT DISTINCT {keys} unnest({list(also_at)}::INT[]), NULL FROM subjects
            )
            GROUP BY {keys} time
        ), curve AS (
            SELECT *, product(1 - events / greatest(at_risk, 1)) OVER so_far AS survival,
                   sum(events / nullif(at_risk * (at_risk - events), 0)) OVER so_far AS greenwood
            FROM counts WINDOW so_far AS ({partition_clause} ORDER BY time)
        ), band AS (
            SELECT *, if(survival IN (0, 1), 0, 1.959964 * sqrt(greenwood) / -ln(survival)) AS w
            FROM curve
        )
        SELECT {keys} time, at_risk, events, censored, survival,
               pow(survival, exp(w)) AS ci_lower, pow(survival, exp(-w)) AS ci_upper
        FROM band
    """


def median_survival_sql(subjects_sql: str, by: Sequence[str] = ()) -> str:
    """Return SQL for each curve's subject count, event count and median survival time."""
    return f"""
        SELECT {_group_keys_sql(by)} max(at_risk) AS subjects, sum(events)::BIGINT AS events,
               min(time) FILTER (survival <= 0.5 + 1e-12) AS median_tenure
        FROM ({kaplan_meier_sql(subjects_sql, by)}) GROUP BY ALL
    """


def logrank_sql(subjects_sql: str) -> str:
    """Return SQL for pairwise log-rank tests between the `level` values of each `factor`.

    The tail probability uses Craig's integral, evaluated by the midpoint rule with the leading
    exponential factored out.
    """
    return f"""
        WITH subjects AS (SELECT * FROM ({subjects_sql}) WHERE level IS NOT NULL),
        counts AS (
            SELECT factor, level, time, sum(event) AS d, count(*) AS ending
            FROM subjects GROUP BY ALL
        ), grid AS (
            SELECT factor, level, time, coalesce(d, 0) AS d,
                   sum(coalesce(ending, 0)) OVER (PARTITION BY factor, level ORDER BY time DESC)
                       AS n
            FROM (SELECT DISTINCT factor, level FROM counts)
            JOIN (SELECT DISTINCT factor, time FROM counts) USING (factor)
            LEFT JOIN counts USING (factor, level, time)
        ), terms AS (
            SELECT a.factor, a.level AS group_a, b.level AS group_b, a.d AS d_a,
                   a.n::DOUBLE AS n_a, b.n::DOUBLE AS n_b, a.d + b.d AS d, a.n + b.n AS n
            FROM grid a JOIN grid b ON a.factor = b.factor AND a.time = b.time AND a.level < b.level
        ), tests AS (
            SELECT factor, group_a, group_b,
                   pow(sum(d_a - d * n_a / n) FILTER (n > 0), 2) / nullif(
                       sum(d * n_a / n * n_b / n * (n - d) / (n - 1)) FILTER (n > 1), 0
                   ) AS s
            FROM terms GROUP BY ALL
        ), tails AS (
            SELECT *, CASE
                WHEN s < 0.001 THEN ln(1 - sqrt(2 * s / pi()) * (1 - s / 6 + s * s / 40))
                ELSE -s / 2 + ln(list_avg(
                    [exp(-s / 2 * pow(tan((i + 0.5) * pi() / 8000), 2)) FOR i IN range(4000)]
                )) END AS log_p
            FROM tests
        )
        SELECT factor, group_a, group_b, s AS test_statistic,
               if(log_p < ln(1e-300), 0, exp(log_p)) AS p, abs(log_p) / ln(2) AS neg_log2_p
        FROM tails
    """


def concordance_sql(subjects_sql: str) -> str:
    """Return SQL for Harrell's C-index of `risk`, pairing each event with all longer survivors."""
    return f"""
        WITH cells AS (SELECT time, event, risk, count(*) AS n FROM ({subjects_sql}) GROUP BY ALL),
        rivals AS (
            SELECT moment, risk,
                   coalesce(sum(n) FILTER (time = moment AND event = 1), 0) AS leaving,
                   coalesce(sum(n) FILTER (time > moment OR event = 0), 0) AS staying
            FROM (SELECT DISTINCT time AS moment FROM cells WHERE event = 1)
            JOIN cells ON time >= moment
            GROUP BY moment, risk
        ), sums AS (
            SELECT *, sum(staying) OVER (PARTITION BY moment) AS all_staying,
                   sum(staying) OVER (PARTITION BY moment ORDER BY risk) - staying AS lower_staying
            FROM rivals
        )
        SELECT coalesce(sum(leaving * all_staying), 0)::BIGINT AS comparable_pairs,
               coalesce(sum(leaving * lower_staying), 0)::BIGINT AS concordant_pairs,
               coalesce(sum(leaving * staying), 0)::BIGINT AS tied_pairs,
               (concordant_pairs + tied_pairs / 2) / nullif(comparable_pairs, 0) AS concordance
        FROM sums
    """
