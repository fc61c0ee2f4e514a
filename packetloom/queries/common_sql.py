"""Common table expressions (CTEs) shared by the reports' DuckDB reference queries.

They are deliberately unoptimised, using whole-group windows and pairwise joins, and share no code with the library.
"""


def first_match(column: str, regex: str) -> str:
    return f"CASE WHEN regexp_matches({column}, '{regex}') THEN regexp_extract({column}, '{regex}', 1) END"


def failed_rules(*names: str) -> str:
    null_checks = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in names
    )
    return f"list_filter([{null_checks}], lambda name: name IS NOT NULL)"


def _parse_endpoint_sql(column: str, prefix: str) -> str:
    part_sql = f"TRY_CAST(split_part({column}, '.', {{}}) AS INTEGER)".format
    is_valid = (
        rf"regexp_full_match({column}, '\d{{1,3}}(\.\d{{1,3}}){{3}}(\.\d{{1,5}})?')"
        f" AND greatest({', '.join(map(part_sql, range(1, 5)))}) <= 255 AND coalesce({part_sql(5)}, 0) <= 65535"
    )
    return f"""
        CASE WHEN {is_valid} THEN array_to_string(string_split({column}, '.')[1:4], '.') END AS {prefix}_ip,
        CASE WHEN {is_valid} THEN {part_sql(5)} END AS {prefix}_port"""


def _timestamp_sql(date_expr: str, time_expr: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({time_expr}, '\d\d:[0-5]\d:[0-5]\d\.\d{{1,6}}') AND {time_expr} < '24'
             THEN TRY_CAST(CAST({date_expr} AS VARCHAR) || ' ' || {time_expr} AS TIMESTAMP) END"""


def _endpoints_and_flags_sql(column: str) -> str:
    rules = {
        "source": r"\s([\d\.]+)\s>",
        "destination": r">\s([\d\.]+):",
        "flags": r"Flags \[([^\]]+)\]",
    }
    return ", ".join(
        f"{first_match(column, regex)} AS {name}" for name, regex in rules.items()
    )


FIELD_NAMES = ("time", "source", "destination", "flags", "length")
LINE_FIELDS = ", ".join(
    [
        first_match("line", r"(\d{2}:\d{2}:\d{2}.\d+)\s") + " AS time",
        _endpoints_and_flags_sql("line"),
        first_match("line", r"length\s(\d*)") + " AS length",
    ]
)

_TYPED_FIELDS = rf"""
    * REPLACE (CASE WHEN regexp_full_match(length, '\d{{1,9}}') THEN TRY_CAST(length AS BIGINT) END AS length),
    {_parse_endpoint_sql("source", "src")}, {_parse_endpoint_sql("destination", "dst")},
    CASE WHEN flags = '.' THEN 'A' WHEN flags IN ('R.', 'S.', 'P.', 'F.') THEN flags[1] ELSE flags END AS flag_group"""

ARCHIVE = f"""
typed AS (SELECT {_TYPED_FIELDS}, {_timestamp_sql("capture_date", "time_of_day")} AS ts FROM packet_records),
attempts AS (
    SELECT * FROM typed WHERE flags = 'S' AND ts IS NOT NULL AND src_ip IS NOT NULL AND dst_port IS NOT NULL)"""

FEED = f"""
fields AS (SELECT *, {LINE_FIELDS} FROM (SELECT DISTINCT * FROM packet_lines)),
same_day AS (SELECT {_TYPED_FIELDS}, {_timestamp_sql("CAST(received_at AS DATE)", "time")} AS guess FROM fields),
packets AS (
    SELECT *, CASE WHEN guess >= received_at + INTERVAL 12 HOUR THEN guess - INTERVAL 1 DAY
                   WHEN guess < received_at - INTERVAL 12 HOUR THEN guess + INTERVAL 1 DAY ELSE guess END AS ts
    FROM same_day WHERE guess IS NOT NULL),
ported AS (SELECT * FROM packets WHERE src_port IS NOT NULL AND dst_port IS NOT NULL),
punctual AS (SELECT * FROM packets WHERE received_at <= ts + INTERVAL 60 SECOND)"""

JSON_RECORDS = rf"""
json_texts AS (SELECT *, regexp_replace(line, '^\s+|,?\s*$', '', 'g') AS text FROM json_lines),
json_records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS doc_index, capture_date,
           {", ".join(f"json_extract_string(text, '$.{name}') AS {name}" for name in FIELD_NAMES)}
    FROM json_texts WHERE json_valid(text) AND text LIKE '{{%'),
json_packets AS (SELECT {_TYPED_FIELDS}, {_timestamp_sql("capture_date", "time")} AS ts FROM json_records)"""

VERBOSE = rf"""
verbose_marked AS (
    SELECT capture_id, line_no, coalesce(line, '') AS line,
           regexp_matches(coalesce(line, ''), '^\d\d:\d\d:\d\d\.\d{{1,6}} ') AS opens
    FROM verbose_lines),
verbose_assigned AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY capture_id ORDER BY line_no) AS packet_no
    FROM verbose_marked),
assembled AS (
    SELECT capture_id, packet_no, count(*) AS line_count,
           min(line_no) AS first_line_no, max(line_no) AS last_line_no,
           count(*) FILTER (line[1] = chr(9)) AS payload_lines,
           string_agg(CASE WHEN opens THEN line WHEN line LIKE '    %' THEN line[4:] END, '' ORDER BY line_no)
               AS header,
           CASE WHEN payload_lines > 0
                THEN string_agg(line[2:], chr(10) ORDER BY line_no) FILTER (line[1] IN ('', chr(9))) END AS payload
    FROM verbose_assigned WHERE packet_no > 0 GROUP BY capture_id, packet_no),
verbose_packets AS (
    SELECT capture_id, packet_no, {_timestamp_sql("capture_date", "split_part(header, ' ', 1)")} AS ts,
           {_endpoints_and_flags_sql("header")},
           TRY_CAST(regexp_extract(header, 'proto[^\(]+\((\d{{1,3}})\)', 1) AS INTEGER) AS protocol,
           TRY_CAST(regexp_extract(header, ', length (\d{{1,9}})\)', 1) AS BIGINT) AS ip_length,
           TRY_CAST(regexp_extract(header, ', length (\d{{1,9}})(?::|$)', 1) AS BIGINT) AS length, payload
    FROM assembled LEFT JOIN captures USING (capture_id))"""

CSV_FLOWS = r"""
csv_headers AS (
    SELECT file_id, list_transform(string_split(line, ','), lambda name: lower(
               replace(replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), ' ', '_'), '/s', '_per_s'))) AS names
    FROM flow_csv_lines WHERE line_no = 1),
csv_fields AS (
    SELECT file_id, line_no, list_transform(
               ['flow_id', 'source_ip', 'timestamp', 'flow_duration', 'flow_bytes_per_s', 'label'],
               lambda name: nullif(string_split(line, ',')[list_position(names, name)], '')) AS f
    FROM flow_csv_lines LEFT JOIN csv_headers USING (file_id) WHERE line_no > 1 AND line <> ''),
csv_flows AS (
    SELECT file_id, line_no, f[1] AS flow_id, f[2] AS source_ip, f[3] AS flow_timestamp,
           CASE WHEN regexp_full_match(f[4], '-?\d{1,18}') THEN TRY_CAST(f[4] AS BIGINT) END AS flow_duration,
           f[5] AS flow_bytes_per_s, f[6] AS label
    FROM csv_fields)"""


def build_flow_ctes(table: str) -> str:
    """Build the CTEs ``flows`` (parsed start and rate), ``usable`` (valid flows) and ``shares`` (bytes per second)."""
    return rf"""
flows AS (
    SELECT *,
           CASE WHEN regexp_full_match(flow_timestamp, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d(:\d\d)?')
                     THEN try_strptime(flow_timestamp, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
                WHEN regexp_full_match(flow_timestamp, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                     THEN try_strptime(flow_timestamp, '%Y-%m-%d %H:%M:%S') END AS start_ts,
           coalesce(trim(flow_bytes_per_s, ' '), '') IN ('', 'NaN') AS no_rate,
           CASE WHEN regexp_full_match(flow_bytes_per_s, ' *(Infinity|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *')
                THEN TRY_CAST(flow_bytes_per_s AS DOUBLE) END AS rate
    FROM {table}),
usable AS (
    SELECT *, start_ts + to_milliseconds(flow_duration) AS end_ts, flow_duration / 1000 AS delta,
           CASE WHEN flow_duration = 0 THEN 0 ELSE rate * delta END AS total_bytes
    FROM flows WHERE start_ts IS NOT NULL AND rate IS NOT NULL AND flow_duration BETWEEN 0 AND 86400000),
shares AS (
    SELECT *, unnest(generate_series(start_ts, end_ts, INTERVAL 1 SECOND)) AS second,
           total_bytes / (flow_duration // 1000 + 1) AS bytes
    FROM usable)"""


BEATS = r"""
messages AS (
    SELECT DISTINCT message_id, CASE WHEN topic LIKE '_%-heartbeat' THEN topic[:-11] END AS sensor,
           CASE WHEN regexp_full_match(
                    message, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [ \d]\d \d\d:\d\d:\d\d UTC \d{4}: beep')
                THEN try_strptime(replace(message[5:], '  ', ' '), '%b %d %H:%M:%S UTC %Y: beep') END AS ts
    FROM heartbeats),
beats AS (
    SELECT *, lag(ts) OVER (PARTITION BY sensor ORDER BY ts) AS previous
    FROM (SELECT DISTINCT sensor, ts FROM messages WHERE sensor IS NOT NULL AND ts IS NOT NULL))"""

CPU = r"""
report_parts AS (
    SELECT DISTINCT report_id, sensor, string_split(report, chr(10)) AS lines,
           regexp_extract(lines[1], '\d\d/\d\d/\d{4}') AS date,
           regexp_extract_all(lines[3], '[^ ]+') AS names, regexp_extract_all(lines[4], '[^ ]+') AS readings
    FROM cpu_reports),
report_pairs AS (
    SELECT *, list_zip(names, readings[:len(names)]) AS pairs
    FROM report_parts WHERE date <> '' AND len(readings) >= len(names)),
reports AS (
    SELECT report_id, sensor, date,
           [p[2] FOR p IN pairs IF p[1] LIKE '%:%'][-1] AS time,
           [p[2] FOR p IN pairs IF p[1] LIKE '%M%' AND p[1] NOT LIKE '%:%'][-1] AS ampm,
           [replace(p[1], '%', '') FOR p IN pairs IF NOT regexp_matches(p[1], '[:M]')] AS metric_names,
           [p[2] FOR p IN pairs IF NOT regexp_matches(p[1], '[:M]')] AS metric_values
    FROM report_pairs),
timed_reports AS (
    SELECT *, metric_values[list_position(metric_names, 'idle')] AS idle_text, TRY_CAST(idle_text AS DOUBLE) AS idle,
           CASE WHEN ampm IS NULL THEN try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M:%S')
                WHEN ampm IN ('AM', 'PM') AND time >= '01'
                     THEN try_strptime(date || ' ' || time || ' ' || ampm, '%m/%d/%Y %I:%M:%S %p') END AS ts
    FROM reports WHERE regexp_full_match(time, '\d\d:\d\d:\d\d')),
samples AS (
    SELECT report_id, sensor, ts, idle, 100 - idle AS busy
    FROM timed_reports WHERE ts IS NOT NULL AND regexp_full_match(idle_text, '\d+(\.\d+)?') AND idle <= 100)"""
