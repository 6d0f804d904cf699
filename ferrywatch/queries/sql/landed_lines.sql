-- One row per line of every file. Line 1 is the header, and stands in for a file without lines.
WITH kinds(extract_kind, names, types) AS (
    VALUES
        (
            'daily',
            ['event_date', 'site_id', 'workflow', 'records_received', 'records_delivered', 'records_valid',
                'p95_latency_seconds', 'bytes_per_record'],
            ['date', 'text', 'text', 'int', 'int', 'int', 'int', 'int']
        ),
        (
            'events',
            ['transfer_id', 'event_ts_utc', 'site_id', 'status', 'retry_count', 'duration_seconds', 'record_count'],
            ['int', 'time', 'text', 'text', 'int', 'int', 'int']
        ),
        (
            'quality',
            ['event_date', 'site_id', 'rule_id', 'records_evaluated', 'records_failed'],
            ['date', 'text', 'text', 'int', 'int']
        ),
        (
            'changes',
            ['change_ts_utc', 'change_id', 'scope', 'change_type', 'description', 'environment'],
            ['time', 'text', 'text', 'text', 'text', 'text']
        )
), opened AS (
    SELECT
        file_id,
        file_name,
        extract_kind,
        row_number() OVER (PARTITION BY extract_kind, file_name ORDER BY landed_ts_utc DESC, file_id DESC) > 1
            AS superseded,
        [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\r?\n') IF line <> '']
            AS lines
    FROM extract_files
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, unnest(range(1, greatest(len(lines), 1) + 1)) AS line_no
    FROM opened
), split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(field[1] = '"', replace(field[2:-3], '""', '"'), field[1:-2])
            FOR field IN regexp_extract_all(line || ',', '"([^"]|"")*",|[^",]*,')
        ] END AS fields
    FROM numbered
), headed AS (
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header FROM split
), bound AS (
    SELECT *, [nullif(fields[list_position(header, name)], '') FOR name IN names] AS cells
    FROM headed
    LEFT JOIN kinds USING (extract_kind)
)
SELECT
    *,
    line_no > 1 AND len(fields) = len(header) AND list_bool_and([
        cells[i] IS NULL OR CASE types[i]
            WHEN 'text' THEN true
            WHEN 'int' THEN regexp_full_match(cells[i], '-?[0-9]{1,18}')
            ELSE regexp_full_match(cells[i][1:10], '\d\d\d\d-\d\d-\d\d')
                AND coalesce(try_cast(cells[i][1:10] AS DATE) >= DATE '0001-01-01', false)
                AND regexp_full_match(cells[i][11:], if(
                    types[i] = 'date', '', 'T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
                ))
        END
        FOR i IN range(1, len(names) + 1)
    ]) AS accepted
FROM bound
