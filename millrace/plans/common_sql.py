"""Shared DuckDB SQL fragments. They intentionally use naive, row-by-row logic."""

_ANY_CHAR = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_WORD = r"[^ \t\n\x0B\f\r]+"
_LOG_LINE_PATTERN = (
    rf"^(\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}})? ({_WORD}) ({_WORD}) \[({_ANY_CHAR}+?)\] "
    rf'"({_ANY_CHAR}*?)" (\d{{3}}) ({_WORD}) "({_ANY_CHAR}*?)" "({_ANY_CHAR}*?)"$'
)
_FIELDS = "['ip', 'client', 'user_name', 'time', 'request', 'status', 'bytes', 'referer', 'agent']"

# In hex-encoded input, match a valid UTF-8 sequence, the longest prefix of a truncated one, or any other byte.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_UNIT = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}?"
    f"|(?:F0[9AB].|F48.|F[123]{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}{{0,2}}|.."
)

PAYLOAD_TEXT = f"""coalesce(try(decode(payload)), array_to_string(list_transform(
    regexp_extract_all(hex(payload), '{_UTF8_UNIT}'),
    lambda unit: coalesce(try(decode(unhex(unit))), chr(65533))), ''))"""

BROKER_LINES = f"""(SELECT DISTINCT topic, partition_id, msg_offset, ts, {PAYLOAD_TEXT} AS line
    FROM broker_messages WHERE topic = 'web.access')"""
SHARD_LINES = f"(SELECT DISTINCT shard_id, sequence_no, ts, {PAYLOAD_TEXT} AS line FROM shard_records)"
COLLECTOR_LINES = f"(SELECT seq, ts, {PAYLOAD_TEXT} AS line FROM collector_events)"

FEED_POSTS = """(
    SELECT seq, ts,
           CASE WHEN json_type(post, '$.user.name') = 'VARCHAR' THEN post ->> '$.user.name' END AS user_name,
           CASE WHEN json_type(post, '$.text') = 'VARCHAR' THEN post ->> '$.text' END AS text
    FROM (SELECT seq, ts, CASE WHEN json_valid(line) THEN line END AS post FROM post_feed))"""


def parse_logs_sql(relation: str = "access_lines") -> str:
    """Build a subquery that parses all log fields, with logged and UTC timestamps and strict and lenient URLs."""
    return rf"""(
    SELECT * EXCLUDE (f),
           nullif(f.ip, '') AS ip, f.client, f.user_name, f.request, f.referer, f.agent,
           CAST(f.status AS INT) AS status,
           CASE WHEN regexp_full_match(f.bytes, '\d{{1,18}}') THEN CAST(f.bytes AS BIGINT) END AS byte_count,
           CASE WHEN regexp_full_match(f.time, '\d\d?/[A-Za-z]{{3}}/\d{{4}}:\d\d:\d\d:\d\d .+')
                THEN to_timestamp(epoch(try_strptime(split_part(f.time, ' ', 1), '%d/%b/%Y:%H:%M:%S')))
           END AS logged_time,
           CASE WHEN regexp_full_match(f.time, '[^ ]+ [+-]\d\d[0-5]\d') AND f.time[-4:] <= '1800'
                THEN to_timestamp(epoch(logged_time) - if(f.time[-5] = '-', -1, 1)
                     * (CAST(f.time[-4:-3] AS INT) * 3600 + CAST(f.time[-2:] AS INT) * 60))
           END AS true_time,
           string_split(rtrim(f.request, ' '), ' ') AS tokens,
           CASE WHEN len(tokens) = 3 THEN tokens[2] ELSE '[error]' END AS url,
           coalesce(tokens[2], '[error]') AS lenient_url
    FROM (SELECT *, coalesce(regexp_matches(line, '{_LOG_LINE_PATTERN}'), false) AS valid,
                 CASE WHEN valid THEN regexp_extract(line, '{_LOG_LINE_PATTERN}', {_FIELDS}) END AS f
          FROM {relation}))"""


LOGS = parse_logs_sql()


def period_start_sql(seconds: int, time: str = "ts") -> str:
    """Build an expression that floors ``time`` to the start of its period, in epoch seconds."""
    return f"(CAST(floor(epoch_us({time}) / {seconds}e6) AS BIGINT) * {seconds})"


def explode_windows_sql(
    relation: str, length: int, slide: int, time: str = "ts"
) -> str:
    """Build a subquery that emits each row once per sliding window containing it, adding ``window_end``."""
    return f"""(
    SELECT * FROM (
        SELECT *, to_timestamp({period_start_sql(slide, time)} + unnest(generate_series(0, {length + slide}, {slide})))
                  AS window_end
        FROM {relation})
    WHERE epoch_us(window_end) - epoch_us({time}) BETWEEN 1 AND {length}000000)"""


def time_spine_sql(seconds: int, table: str = "access_lines") -> str:
    """Build a time spine subquery with the ``start`` of every period in the table's time range."""
    start = period_start_sql(seconds)
    return f"(SELECT unnest(generate_series(min({start}), max({start}), {seconds})) AS start FROM {table})"


def top_ten_sql(
    relation: str,
    key: str,
    length: int,
    slide: int,
    count_alias: str = "hits",
    time: str = "ts",
) -> str:
    """Build a query for the ten most frequent keys in each window."""
    return f"""
    SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, {key}) AS INT) AS rank,
           {key}, count(*) AS {count_alias}
    FROM {explode_windows_sql(f"(SELECT {time}, {key} FROM {relation})", length, slide, time)}
    GROUP BY window_end, {key}
    QUALIFY rank <= 10"""


def points(table: str, num_features: int, labeled: bool = True) -> str:
    """Build a subquery that parses lines into ``(seq, ts, label, features)``, dropping invalid rows."""
    number = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    dense = rf"\[(?:{number}(?:,{number})*)?\]"
    sparse = rf"\((\d+),(\[(?:\d+(?:,\d+)*)?\]),({dense})\)"
    point_expr = "tight" if labeled else "'(0,' || tight || ')'"
    return rf"""(
    WITH tightened AS (
        SELECT seq, ts, regexp_replace(trim(line, ' '), ' *([][(),]) *', '\1', 'g') AS tight, {point_expr} AS point
        FROM {table}),
    divided AS (
        SELECT seq, ts, TRY_CAST(regexp_extract(point, '^\(?({number}),', 1) AS DOUBLE) AS label,
               CASE WHEN regexp_full_match(point, '{number},{number}( {number})*')
                    THEN '[' || replace(split_part(point, ',', 2), ' ', ',') || ']'
                    ELSE regexp_extract(point, '^\({number},(.*)\)$', 1) END AS vector
        FROM tightened),
    numbers AS (
        SELECT *, TRY_CAST(s.indices AS INT[]) AS indices, TRY_CAST(s.entries AS DOUBLE[]) AS entries
        FROM (SELECT *, regexp_extract(vector, '^{sparse}$', ['size', 'indices', 'entries']) AS s FROM divided)),
    expanded AS (
        SELECT seq, ts, label,
               CASE WHEN regexp_full_match(vector, '{dense}') THEN TRY_CAST(vector AS DOUBLE[])
                    WHEN TRY_CAST(s.size AS INT) = {num_features} AND len(indices) = len(entries)
                         AND indices = list_filter(range({num_features}), lambda i: list_contains(indices, i))
                    THEN list_transform(range({num_features}), lambda i: coalesce(entries[list_position(indices, i)], 0))
               END AS features
        FROM numbers)
    SELECT * FROM expanded
    WHERE isfinite(label) AND len(features) = {num_features} AND len(list_filter(features, lambda x: isfinite(x))) = {num_features})"""
