"""DuckDB reference SQL that tests use to verify the results of each flight query."""

DATA_LINES = """
    SELECT line_pos, line FROM flight_lines
    WHERE line <> (SELECT arg_min(line, line_pos) FROM flight_lines)
"""

_NUMBERED = f"""
    SELECT row_number() OVER (ORDER BY line_pos) - 1 AS row_id, line_pos, line,
           string_split(line, ',') AS fields, fields[4] AS origin
    FROM ({DATA_LINES})
"""

NUMBERED_LINES = f"SELECT row_id, line FROM ({_NUMBERED})"

LINE_ORIGINS = f"SELECT line_pos, origin FROM ({_NUMBERED})"

PARTITION_ASSIGNMENT = f"""
    SELECT row_id, origin, if(origin = 'ATL', 0, 1 + row_id % 3)::INT AS partition_id, line
    FROM ({_NUMBERED})
"""

_AUDIT_TEMPLATE = """
    SELECT id::INT AS partition_id, count(placed.partition_id) AS row_count,
           count(*) FILTER (origin = 'ATL') AS hot_count
    FROM range(4) ids(id) LEFT JOIN ({placed}) placed ON placed.partition_id = id
    GROUP BY id
"""

HOT_ORIGIN_AUDIT = _AUDIT_TEMPLATE.format(placed=PARTITION_ASSIGNMENT)

_SIZED_AUDIT = f"""
    WITH numbered AS ({_NUMBERED}),
    layout AS (
        SELECT greatest(1, ceil(count(*) FILTER (origin = 'ATL') / 4e6))::BIGINT AS hot,
               greatest(3, ceil(count(*) FILTER (origin IS DISTINCT FROM 'ATL') / 4e6))::BIGINT
                   AS shared
        FROM numbered
    ), placed AS (
        SELECT origin, if(origin = 'ATL', row_id % hot, hot + row_id % shared) AS id
        FROM numbered, layout
    )
    SELECT ids.id::INT AS partition_id, count(placed.id) AS row_count,
           count(*) FILTER (origin = 'ATL') AS hot_count
    FROM (SELECT unnest(range(hot + shared)) AS id FROM layout) ids
    LEFT JOIN placed ON placed.id = ids.id
    GROUP BY ids.id
"""

PARTITION_SIZES = f"SELECT partition_id, row_count FROM ({_SIZED_AUDIT})"

HOT_LINES_BY_PARTITION = f"SELECT partition_id, hot_count FROM ({_SIZED_AUDIT})"

STREAMED_ROUTING = _AUDIT_TEMPLATE.format(placed="""
        SELECT string_split(line, ',')[4] AS origin,
               if(origin = 'ATL', 0, 1 + (line_pos % 3 + 3) % 3) AS partition_id
        FROM flight_lines WHERE line <> 'date,delay,distance,origin,destination'
    """)

_ISOLATION_TEMPLATE = """
    WITH numbered AS ({numbered}),
    hot AS (
        SELECT origin, count(*) AS flights, {width} AS width
        FROM numbered WHERE origin IS NOT NULL
        GROUP BY origin HAVING count(*) * 20 >= (SELECT count(*) FROM numbered)
    ), reserved AS (
        SELECT origin, width, sum(width) OVER (ORDER BY flights DESC, origin) - width AS first_id
        FROM hot
    ), layout AS (
        SELECT coalesce(sum(width), 0)::BIGINT AS first_shared,
               (SELECT count(*) FROM numbered) - coalesce(sum(flights), 0) AS other_flights
        FROM hot
    ), placed AS (
        SELECT origin, coalesce(first_id + row_id % width, first_shared + row_id % {shared}) AS id
        FROM numbered LEFT JOIN reserved USING (origin), layout
    )
    SELECT ids.id::INT AS partition_id, min(origin) FILTER (ids.id < first_shared) AS hot_origin,
           count(placed.id) AS row_count, count(DISTINCT origin) AS origin_count
    FROM (SELECT first_shared, unnest(range(first_shared + {shared})) AS id FROM layout) ids
    LEFT JOIN placed ON placed.id = ids.id
    GROUP BY ids.id
"""

AUTO_ISOLATION = _ISOLATION_TEMPLATE.format(numbered=_NUMBERED, shared=8, width="1")

BALANCED_ISOLATION = _ISOLATION_TEMPLATE.format(
    numbered=_NUMBERED,
    shared="greatest(8, ceil(other_flights / 4e6))::BIGINT",
    width="ceil(count(*) / 4e6)::BIGINT",
)

DELAY_BY_ORIGIN = f"""
    SELECT origin, count(*) AS flights, count(*) / sum(count(*)) OVER () AS share,
           count(delay) AS known_delays, avg(delay) AS avg_delay, max(delay) AS max_delay
    FROM (
        SELECT origin,
               try_cast(regexp_extract(fields[2], '^-?[0-9]{{1,9}}$') AS INT) AS delay
        FROM ({_NUMBERED})
    )
    GROUP BY origin
"""

TYPED_LOAD = f"""
    SELECT line_pos, status, kept[1] AS departure, try_cast(kept[2] AS INT) AS delay,
           kept[3]::INT AS distance, kept[4] AS origin, kept[5] AS destination
    FROM (
        SELECT line_pos,
               CASE WHEN len(fields) <> 5 THEN 'field_count'
                    WHEN NOT regexp_full_match(fields[1], '[0-9]{{8}}') THEN 'bad_date'
                    WHEN NOT regexp_full_match(fields[2], '(-?[0-9]{{1,9}})?') THEN 'bad_delay'
                    WHEN NOT regexp_full_match(fields[3], '[0-9]{{1,9}}') THEN 'bad_distance'
                    WHEN NOT regexp_full_match(fields[4], '[A-Z]{{3}}') THEN 'bad_airport'
                    WHEN NOT regexp_full_match(fields[5], '[A-Z]{{3}}') THEN 'bad_airport'
                    ELSE 'ok' END AS status,
               if(status = 'ok', fields, NULL) AS kept
        FROM ({_NUMBERED})
    )
"""
