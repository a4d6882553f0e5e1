"""DuckDB reference SQL that tests use to verify the results of each course query."""

_FINITE_RATING_EXPR = "if(isfinite(rating), rating, NULL)"
_ROUNDED_RATING_EXPR = (
    f"round({_FINITE_RATING_EXPR}::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE"
)
_RECENT_PREDICATE = "created > TIMESTAMP '2018-01-01'"

JOINED_COURSES = """
    SELECT c.id AS course_id, title AS course_title, created, rating, instructors_id,
           display_name, job_title
    FROM courses c JOIN instructors i ON i.id = instructors_id
"""

COURSE_LISTING = f"""
    SELECT course_title, display_name, job_title, rating AS course_rating, created
    FROM ({JOINED_COURSES})
"""

COURSE_TEACHERS = """
    SELECT courses.id AS course_id, instructors_id, instructors.id, display_name
    FROM courses JOIN instructors ON instructors_id = instructors.id
"""

JOINED_PREVIEW = f"{JOINED_COURSES} ORDER BY ALL LIMIT 5"

RECENT_COURSES = f"SELECT * FROM courses WHERE {_RECENT_PREDICATE}"

KEYWORD_COURSES = "SELECT * FROM courses WHERE lower(title) LIKE '%spark%'"

INTERVIEW_COURSES = (
    "SELECT * FROM courses WHERE regexp_matches(lower(title), 'interviews?')"
)

# Full Unicode lower-casing keeps the dot of a dotted capital I, which DuckDB drops.
SEARCHABLE_TITLES = """
    SELECT id, lower(replace(title, chr(304), 'i' || chr(775))) AS search_title FROM courses
"""

ROUNDED_RATINGS = (
    f"SELECT id, rating, {_ROUNDED_RATING_EXPR} AS course_rating FROM courses"
)

SORTED_CATALOGUE = f"""
    SELECT id, title, {_ROUNDED_RATING_EXPR} AS course_rating, created FROM courses
    ORDER BY course_rating DESC, created DESC, id, title
"""

_RANKING_TEMPLATE = f"""
    SELECT row_number() OVER (ORDER BY course_rating DESC, created DESC, id, title) AS place, *
    FROM (SELECT id, title, {_ROUNDED_RATING_EXPR} AS course_rating, created FROM ({{matches}}))
"""

INTERVIEW_RANKING = _RANKING_TEMPLATE.format(matches=INTERVIEW_COURSES)

KEYWORD_RANKING = _RANKING_TEMPLATE.format(matches=KEYWORD_COURSES)

BEST_INTERVIEW_COURSES = f"""
    SELECT * REPLACE (place::INT AS place) FROM ({INTERVIEW_RANKING}) WHERE place <= 5
"""

STREAMED_MATCHES = f"""
    SELECT course_id, course_title, rating, created, display_name, job_title
    FROM ({JOINED_COURSES}) WHERE lower(course_title) LIKE '%spark%' AND {_RECENT_PREDICATE}
"""

_BEST_MATCH = f"""
    {STREAMED_MATCHES}
    ORDER BY {_FINITE_RATING_EXPR} DESC, course_id, course_title, created, display_name, job_title LIMIT 1
"""

TOP_INSTRUCTOR = f"SELECT display_name, job_title FROM ({_BEST_MATCH})"

SEARCH_REPORT = f"""
    SELECT 'top_spark' AS section, 1 AS place, course_id, course_title AS title,
           {_FINITE_RATING_EXPR} AS course_rating, created, display_name, job_title
    FROM ({_BEST_MATCH})
    UNION ALL
    SELECT 'interview', *, NULL, NULL FROM ({BEST_INTERVIEW_COURSES})
"""

TOP_INSTRUCTORS_BY_TOPIC = f"""
    SELECT keyword,
           row_number() OVER (
               PARTITION BY keyword ORDER BY {_FINITE_RATING_EXPR} DESC, course_id, display_name, job_title
           )::INT AS place,
           course_id, {_FINITE_RATING_EXPR} AS rating, display_name, job_title
    FROM ({JOINED_COURSES})
    JOIN unnest(['spark', 'sql', 'interview', 'machine learning', 'análisis']) topics(keyword)
      ON contains(lower(course_title), keyword)
    WHERE {_RECENT_PREDICATE}
    QUALIFY place <= 3
"""

JOIN_AUDIT = """
    WITH listed AS (
        SELECT instructors_id, coalesce(n, 0) AS listings,
               CASE WHEN instructors_id IS NULL THEN 'no_key' WHEN listings = 0 THEN 'unknown'
                    WHEN listings = 1 THEN 'single' ELSE 'multiple' END AS outcome
        FROM courses LEFT JOIN (SELECT id, count(*) AS n FROM instructors GROUP BY id) i
          ON i.id = instructors_id
    )
    SELECT outcome, count(listings) AS course_rows,
           count(DISTINCT instructors_id) AS instructor_ids,
           coalesce(sum(listings), 0)::BIGINT AS joined_rows
    FROM unnest(['no_key', 'unknown', 'single', 'multiple']) outcomes(outcome)
    LEFT JOIN listed USING (outcome)
    GROUP BY outcome
"""

RATINGS_BY_YEAR = f"""
    SELECT year(created)::INT AS created_year, count(*) AS course_rows,
           count(*) FILTER ({_FINITE_RATING_EXPR} > 0) AS rated_rows,
           avg(rating) FILTER ({_FINITE_RATING_EXPR} > 0) AS avg_rating
    FROM courses GROUP BY ALL
"""

BEST_COURSE_PER_INSTRUCTOR = f"""
    SELECT instructors_id, count(*) OVER (PARTITION BY instructors_id) AS course_rows,
           id AS course_id, title, {_FINITE_RATING_EXPR} AS rating, created
    FROM courses WHERE instructors_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instructors_id ORDER BY {_FINITE_RATING_EXPR} DESC, created DESC, id, title
    ) = 1
"""

CSV_ROUND_TRIP = r"""
    SELECT * REPLACE (nullif(regexp_replace(title, '\r\n?', chr(10), 'g'), '') AS title)
    FROM courses
"""
