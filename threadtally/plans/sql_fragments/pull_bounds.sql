-- pulls: each pull with its bounds in epoch seconds, null where the text is unreadable.
instants AS (
    SELECT written, epoch(try_cast(written AS TIMESTAMPTZ))::BIGINT AS seconds
    FROM (SELECT interval_start AS written FROM api_pulls UNION SELECT interval_end FROM api_pulls)
    WHERE regexp_full_match(
        written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
    )
),
pulls AS (
    SELECT api_pulls.*, s.seconds AS start_utc, e.seconds AS end_utc
    FROM api_pulls
    LEFT JOIN instants s ON s.written = interval_start
    LEFT JOIN instants e ON e.written = interval_end
)
